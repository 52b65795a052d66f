"""Test benchmark decontamination against a brute-force reference implementation."""

import hashlib
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from lendframe.llm import decontamination, jobs
from lendframe.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import support
from tests.llm.support import make_partitioned_df, generate_text, collect_row_counts

ITEMS_DDL = "item_id long, text string"
QUESTION = generate_text("question", 30)


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_ngram[words[start : start + 13]].add(item_id)
    ngram_lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in rows:
        words, matched_positions, matched_ids = split_words(text), set(), set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if (ngram := words[start : start + length]) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        item_ids = tuple(sorted(str(item_id) for item_id in matched_ids - {None}))
        yield doc_id, len(words), len(matched_positions), item_ids, bool(
            matched_positions
        ) and 20 * len(matched_positions) >= len(words)


@pytest.mark.parametrize("broadcast_limit", [decontamination.MAX_BROADCAST_SHINGLES, 0])
def test_contamination_matches_brute_force_on_edge_cases(
    spark, without_broadcast, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SHINGLES", broadcast_limit)
    words = QUESTION.split()
    items = [
        *[(item_id, QUESTION) for item_id in (9, 10, 10)],
        (2, "Short, item!"),
        (3, "ÉCHO"),
        (4, "la " * 15),
        (5, "one two three four five six seven"),
        (None, "no id here"),
        *[(6, text) for text in (None, "", "?!")],
    ]
    texts = [
        QUESTION,
        "; ".join(words[3:16]).replace("a", "A"),
        " ".join(words[3:15]),
        " ".join(reversed(words)),
        " ".join([*words[:12], "other", *words[13:25]]),
        " ".join(words[:13]) + " " + generate_text(1, 247),
        " ".join(words[:13]) + " " + generate_text(1, 248),
        f"{generate_text('long', 30_000)} {QUESTION} short item",
        "short short item item short",
        "écho Écho",
        "la " * 500,
        "two three four five six seven one two three four five six",
        "No ID_here",
        "",
        None,
    ]
    rows = [
        *enumerate(texts),
        (0, QUESTION),
        (0, "same id, clean text"),
        (None, "a short item"),
    ]
    result = find_contamination(
        make_partitioned_df(spark, rows), make_partitioned_df(spark, items, ITEMS_DDL)
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in result
    )
    assert actual == Counter(brute_force_contamination(rows, items))


def test_longer_prefix_matches_window_with_one_substituted_word(spark):
    words = QUESTION.split()[:13]
    rows = [(i, " ".join([*words[:i], "other", *words[i + 1 :]])) for i in range(13)]
    rows.append(
        (13, " ".join([*words[:3], "other", *words[4:9], "other", *words[10:]]))
    )
    benchmark = make_partitioned_df(spark, [(1, " ".join(words))], ITEMS_DDL)
    result = find_contamination(
        make_partitioned_df(spark, rows), benchmark, shingle_words=3, missing_shingles=3
    )
    assert set(collect_row_counts(result, "doc_id", "n_hit")) == {
        *[(i, 13) for i in range(13)],
        (13, 0),
    }


def test_contamination_matches_brute_force_on_skewed_data(spark, without_broadcast):
    rows = [
        (doc_id, f"{generate_text(doc_id, doc_id % 40)} {QUESTION * (doc_id % 3 == 0)}")
        for doc_id in range(600)
    ]
    items = [(1, " ".join(QUESTION.split()[:14]))]
    result = find_contamination(
        make_partitioned_df(spark, rows), make_partitioned_df(spark, items, ITEMS_DDL)
    )
    assert collect_row_counts(result, "doc_id", "n_words", "n_hit") == Counter(
        row[:3] for row in brute_force_contamination(rows, items)
    )


def test_handles_empty_input_and_conflicting_columns(spark):
    benchmark = make_partitioned_df(spark, [(1, QUESTION)], ITEMS_DDL)
    docs = support.with_conflicting_columns(
        make_partitioned_df(spark, [(1, QUESTION), (2, None)]), "n_hit", "contaminated"
    )
    assert find_contamination(make_partitioned_df(spark, []), benchmark).count() == 0
    assert collect_row_counts(
        find_contamination(docs, make_partitioned_df(spark, [], ITEMS_DDL)),
        "n_hit",
        "contaminated",
    ) == {(0, False): 2}
    assert (
        drop_contaminated(docs, benchmark).collect()
        == docs.filter("doc_id = 2").collect()
    )


def test_job_matches_brute_force_on_sample_documents(spark, data_dir, sample_documents):
    items = [
        tuple(item.values())
        for item in pq.read_table(f"{data_dir}/benchmark.parquet").to_pylist()
    ]
    expected = Counter(
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, contaminated in brute_force_contamination(
            [(row["doc_id"], row["text"]) for row in sample_documents], items
        )
    )
    assert collect_row_counts(jobs.benchmark_contamination(spark, data_dir)) == expected
