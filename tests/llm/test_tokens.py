"""Test token counts and the token store against the `tokenizers` library."""

import zlib
from collections import Counter
from itertools import accumulate, product

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendframe.errors import LendframeError
from lendframe.llm import jobs, vocabularies
from lendframe.llm.token_counts import count_tokens
from lendframe.llm.token_store import read_token_store, write_token_store
from tests.llm import support
from tests.llm.support import make_partitioned_df, generate_text, collect_row_counts

# All three-fragment sequences are tested to cover the boundaries between character classes.
FRAGMENTS = [
    "a",
    "é",
    "à",
    "7",
    " ",
    "  ",
    "\n",
    "\xa0",
    "\u2003",
    "\x1c",
    "'",
    "'s",
    ".",
    "漢",
    "🙂",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "\0",
    "a" * 5001,
    "=" * 777,
    " " * 300 + "x",
    "I'll say it's they'RE <|endoftext| <|endoftext|><|endoftext|>",
    generate_text("long", 30_000),
    generate_text("unbroken", 1500, "abcdefghijklmnopqrstuvwxyz").replace(" ", ""),
    *["".join(parts) for parts in product(FRAGMENTS, repeat=3)],
]


def reference_token_ids(tokenizer_file, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def read_token_ids(spark, path, predicate=None):
    rows = read_token_store(spark, path, predicate).orderBy("start").collect()
    return [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ]


def expected_store(tokenizer_file, rows, end_id=2):
    sequences = [
        [*token_ids, end_id]
        for token_ids in reference_token_ids(tokenizer_file, [text for _, text in rows])
    ]
    return list(
        zip(
            [doc_id for doc_id, _ in rows],
            accumulate(map(len, sequences), initial=0),
            sequences,
        )
    )


def test_token_counts_match_reference_tokenizer_on_edge_cases(spark, tokenizer_file):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (None, "no id")]
    expected_counts = map(
        len, reference_token_ids(tokenizer_file, [text for _, text in rows])
    )
    result = count_tokens(
        support.with_conflicting_columns(make_partitioned_df(spark, rows), "n_tokens"),
        tokenizer_file,
    )
    assert collect_row_counts(result, "doc_id", "n_tokens") == Counter(
        zip([doc_id for doc_id, _ in rows], expected_counts)
    )
    assert support.preserves_conflicting_columns(result.first())
    assert count_tokens(make_partitioned_df(spark, []), tokenizer_file).collect() == []


def test_count_tokens_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            make_partitioned_df(spark, []),
            vocabularies.resolve_tokenizer_path("word_bpe_49k.json"),
        )


def test_store_round_trips_edge_case_rows(spark, tokenizer_file, tmp_path):
    rows = [
        *[(-5, "the same row")] * 2000,
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
    ]
    docs = support.with_conflicting_columns(
        make_partitioned_df(spark, rows), "order", "frame", "row"
    )
    write_token_store(docs, f"{tmp_path}/a store", tokenizer_file, end_id=2)
    expected = expected_store(tokenizer_file, rows)
    assert read_token_ids(spark, f"{tmp_path}/a store") == expected
    assert read_token_ids(spark, f"{tmp_path}/a store", "doc_id = 6") == [
        expected[2006]
    ]


def test_store_supports_custom_tokenizer_sort_order_and_32_bit_ids(spark, tmp_path):
    tokenizer_path = vocabularies.resolve_tokenizer_path("word_bpe_49k.json")
    rows = [(3, "Hello, World"), (2, None), (1, "it's 2 up")]
    write_token_store(
        make_partitioned_df(spark, rows),
        str(tmp_path),
        tokenizer_path,
        end_id=70_000,
        order_by=[-F.col("doc_id")],
    )
    assert read_token_ids(spark, str(tmp_path)) == expected_store(
        tokenizer_path, rows, 70_000
    )


def test_empty_store_is_readable_and_cannot_be_overwritten(
    spark, tokenizer_file, tmp_path
):
    write_token_store(
        make_partitioned_df(spark, []), str(tmp_path), tokenizer_file, end_id=2
    )
    assert read_token_ids(spark, str(tmp_path)) == []
    with pytest.raises(LendframeError, match="not empty"):
        write_token_store(
            make_partitioned_df(spark, []), str(tmp_path), tokenizer_file, end_id=2
        )


def test_dictionary_improves_short_document_compression_and_is_validated_on_read(
    spark, tokenizer_file, tmp_path, sample_documents
):
    docs = make_partitioned_df(
        spark,
        [
            (row["doc_id"], line)
            for row in sample_documents
            for line in row["text"].splitlines()[:8]
        ],
    )
    write_token_store(docs, f"{tmp_path}/with", tokenizer_file, end_id=2)
    write_token_store(
        docs, f"{tmp_path}/without", tokenizer_file, end_id=2, dictionary_documents=0
    )
    sizes = [
        sum(shard.stat().st_size for shard in tmp_path.glob(f"{name}/shards/*"))
        for name in ("with", "without")
    ]
    assert sizes[0] < 0.9 * sizes[1]

    # Simulate corruption of a shard header, then of the dictionary file.
    shard = next(tmp_path.glob("with/shards/*.bin"))
    shard.write_bytes(bytes(32) + shard.read_bytes()[32:])
    with pytest.raises(PythonException, match="another dictionary"):
        read_token_ids(spark, f"{tmp_path}/with")
    (tmp_path / "with/dictionary.zstd").write_bytes(b"another")
    with pytest.raises(LendframeError, match="dictionary"):
        read_token_store(spark, f"{tmp_path}/with")


def test_jobs_match_reference_tokenizer_on_sample_documents(
    spark, data_dir, tokenizer_file, sample_documents
):
    rows = sorted((row["doc_id"], row["text"]) for row in sample_documents)
    expected = expected_store(tokenizer_file, rows)
    assert collect_row_counts(jobs.token_store_round_trip(spark, data_dir)) == Counter(
        (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for doc_id, start, token_ids in expected
    )
    assert collect_row_counts(jobs.document_token_counts(spark, data_dir)) == Counter(
        (doc_id, len(text.encode()), len(token_ids) - 1, len(token_ids) - 1 > 512)
        for (doc_id, text), (*_, token_ids) in zip(rows, expected)
    )
