"""Test helpers and small synthetic corpora that cover edge cases."""

import random
from collections import Counter

from pyspark.sql import functions as F

from lendframe.frames import create_small_dataframe

DOCUMENTS_DDL = "doc_id long, text string"

# Column names that the operators use internally, plus one that requires quoting.
INTERNAL_COLUMN_NAMES = [
    "document",
    "row_key",
    "doc_rank",
    "words",
    "cut",
    "spans",
    "paths",
    "copy",
    "count",
    "rest",
    "a.b",
]


def generate_text(seed, n_words, alphabet="abcdefghé"):
    """Generate seeded random words. Texts from different seeds share no long word sequence."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def make_partitioned_df(spark, rows, ddl=DOCUMENTS_DDL, partitions=3):
    return create_small_dataframe(spark, rows, ddl).repartition(partitions)


def with_conflicting_columns(docs_df, *output_columns):
    return docs_df.select(
        "*",
        *[
            F.lit("mine").alias(name)
            for name in [*INTERNAL_COLUMN_NAMES, *output_columns]
        ],
    )


def preserves_conflicting_columns(row):
    return all(row[name] == "mine" for name in INTERNAL_COLUMN_NAMES)


def collect_row_counts(df, *columns):
    """Collect the rows into a ``Counter`` for order-independent comparison."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def make_duplicate_corpus():
    """Build a corpus of deduplication edge cases.

    Includes exact and near duplicates, a shared passage, periodic and very long texts, blank and null texts, a null
    ID and duplicate rows.
    """
    passage = generate_text("passage", 60)
    original = generate_text("original", 300)
    words = original.split()
    texts = [
        original,
        original,
        " ".join([*words[:100], "changed", *words[101:]]),
        "\t" + " \r\n".join(words[50:200]) + "\x0b",
        original.upper(),
        "again " * 700,
        "one two three " * 90,
        "x" * 1000,
        f"{generate_text('a', 40)} {generate_text('twice', 45)} {generate_text('b', 5)} {generate_text('twice', 45)}",
        " ".join(words[:19]),
        " ".join(words[:20]),
        f"{generate_text('long', 40_000)} {passage}",
        "",
        "  \n ",
        None,
        *[
            f"{generate_text(seed, seed % 25)} {passage} {generate_text(-seed - 0.5, seed % 7)}"
            for seed in range(60)
        ],
    ]
    rows = [(3 * index - 10, text) for index, text in enumerate(texts)]
    return [
        *rows,
        rows[0],
        rows[0],
        rows[2],
        (None, f"{generate_text('no id', 30)} {passage}"),
    ]


def brute_force_duplicate_positions(sequences, window_size):
    """Given ``{doc_id: sequence}``, return each document's positions covered by a duplicate of an earlier window."""
    seen, duplicate_positions = set(), {}
    for doc_id in sorted(sequences, key=lambda doc_id: (doc_id is None, doc_id)):
        sequence, duplicate_positions[doc_id] = sequences[doc_id], set()
        for start in range(len(sequence) - window_size + 1):
            if (ngram := sequence[start : start + window_size]) in seen:
                duplicate_positions[doc_id].update(range(start, start + window_size))
            seen.add(ngram)
    return duplicate_positions


def find_contiguous_spans(positions):
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )
