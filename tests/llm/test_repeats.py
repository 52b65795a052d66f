"""Test word- and byte-level span deduplication against a brute-force reference implementation."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendframe.llm import jobs, word_repeats
from lendframe.llm.byte_repeats import remove_repeated_bytes, find_matching_suffixes
from lendframe.llm.word_repeats import compact_paths, remove_repeated_words
from tests.llm import support
from tests.llm.support import (
    make_partitioned_df,
    find_contiguous_spans,
    generate_text,
    brute_force_duplicate_positions,
    collect_row_counts,
)


def as_bytes(text):
    return (text or "").encode()


def as_words(text):
    return tuple(as_bytes(text).split())


def expected_rows(rows, tokenize, window):
    duplicate_positions = brute_force_duplicate_positions(
        {doc_id: tokenize(text) for doc_id, text in rows}, window
    )
    for doc_id, text in rows:
        retained_symbols = [
            symbol
            for i, symbol in enumerate(tokenize(text))
            if i not in duplicate_positions[doc_id]
        ]
        yield doc_id, tuple(find_contiguous_spans(duplicate_positions[doc_id])), (
            bytes(retained_symbols)
            if tokenize is as_bytes
            else b" ".join(retained_symbols)
        )


def check_bytes(spark, rows, window, **options):
    result = remove_repeated_bytes(
        make_partitioned_df(spark, rows), min_bytes=window, **options
    ).collect()
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept)) for row in result
    )
    assert actual == Counter(expected_rows(rows, as_bytes, window))


def check_words(spark, rows, window, **options):
    result = remove_repeated_words(
        make_partitioned_df(spark, rows), min_words=window, **options
    ).collect()
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.removed)), row.kept.encode())
        for row in result
    )
    assert actual == Counter(expected_rows(rows, as_words, window))
    assert all(row.n_words == len(as_words(row.text)) for row in result)


@pytest.mark.parametrize(("check", "window"), [(check_bytes, 100), (check_words, 20)])
@pytest.mark.parametrize("segments_per_route", [1024, 1])
def test_deduplicates_edge_cases_with_and_without_skew_handling(
    spark, without_broadcast, check, window, segments_per_route
):
    check(
        spark,
        support.make_duplicate_corpus(),
        window,
        segments_per_route=segments_per_route,
    )


@pytest.mark.parametrize(
    ("check", "window"),
    [(check_bytes, 5), (check_bytes, 27), (check_words, 2), (check_words, 12)],
)
def test_deduplicates_random_text_with_two_word_vocabulary(spark, check, window):
    rng = random.Random(window)
    check(
        spark,
        [
            (doc_id, " ".join(rng.choices("ab", k=rng.randrange(120))))
            for doc_id in range(80)
        ],
        window,
    )


@pytest.mark.parametrize(("check", "window"), [(check_bytes, 100), (check_words, 20)])
def test_deduplicates_across_arrow_batch_boundaries(spark, check, window):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        check(
            spark,
            [
                row
                for row in support.make_duplicate_corpus()
                if len(row[1] or "") < 10_000
            ],
            window,
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_repeats_respect_minimum_length_and_document_boundaries(spark):
    text = generate_text("ascii", 60, "abcdefgh")
    check_bytes(
        spark,
        [
            (1, text[:150]),
            (2, text[150:]),
            (3, text[100:200]),
            (4, text[:99]),
            (5, text[:100]),
        ],
        100,
    )


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_words])
def test_handles_empty_input_and_conflicting_columns(spark, operator):
    assert operator(make_partitioned_df(spark, [])).count() == 0
    docs = support.with_conflicting_columns(
        make_partitioned_df(
            spark, [(1, generate_text(1, 30)), (2, generate_text(1, 30))]
        ),
        "Kept",
        "removed",
    )
    original, duplicate = operator(docs).orderBy("doc_id").collect()
    assert support.preserves_conflicting_columns(duplicate)
    assert (original.removed, len(duplicate.removed), len(duplicate.kept)) == ([], 1, 0)


@given(st.text("ab\0é", min_size=12, max_size=80), st.integers(1, 12))
@settings(deadline=None)
def test_radix_sort_returns_only_matching_suffixes_in_order(text, depth):
    data = text.encode()
    windows = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    starts = np.arange(len(windows))
    suffixes, is_group_start = find_matching_suffixes(
        np.frombuffer(data, np.uint8), starts, starts == 0, depth
    )
    expected_matches = sorted(
        (window, start)
        for start, window in enumerate(windows)
        if windows.count(window) > 1
    )
    assert suffixes.tolist() == [start for _, start in expected_matches]
    assert is_group_start.tolist() == [
        windows.index(window) == start for window, start in expected_matches
    ]


def test_compact_paths_merges_only_spans_contiguous_in_document_and_source(spark):
    ddl = "doc_rank long, row_key long, start int, windows int, source_rank long, source_key long, source_start int"
    contiguous_spans = [
        (9, 0, 0, 4, 1, 0, 10),
        (9, 0, 4, 3, 1, 0, 14),
        (9, 0, 7, 1, 1, 0, 17),
    ]
    other_source_span = (9, 0, 8, 2, 2, 0, 18)
    non_adjacent_span = (9, 0, 20, 5, 1, 0, 30)
    paths = compact_paths(
        make_partitioned_df(
            spark, [*contiguous_spans, other_source_span, non_adjacent_span], ddl
        ),
        20,
    )
    assert set(
        collect_row_counts(paths, "start", "words", "source_rank", "source_start")
    ) == {
        (0, 27, 1, 10),
        (8, 21, 2, 18),
        (20, 24, 1, 30),
    }


def test_node_hash_collisions_do_not_remove_text(spark, monkeypatch):
    class CollidingMatcher(word_repeats.EdgeMatcher):
        def symbols(self, texts):
            hashes, offsets = super().symbols(texts)
            return np.zeros_like(hashes), offsets

    monkeypatch.setattr(word_repeats, "EdgeMatcher", CollidingMatcher)
    result = remove_repeated_words(
        make_partitioned_df(
            spark, [(1, generate_text(1, 50)), (2, generate_text(2, 50))]
        )
    )
    assert all(row.kept == row.text for row in result.collect())


def test_jobs_match_brute_force_on_sample_documents(spark, data_dir, sample_documents):
    rows = [(row["doc_id"], row["text"]) for row in sample_documents]

    def compute_expected_summaries(tokenize, window):
        for (doc_id, removed_spans, retained_bytes), (_, text) in zip(
            expected_rows(rows, tokenize, window), rows
        ):
            n_removed = sum(end - start for start, end in removed_spans)
            yield doc_id, len(tokenize(text)), n_removed, len(
                removed_spans
            ), hashlib.sha256(retained_bytes).hexdigest()

    assert collect_row_counts(jobs.repeated_byte_spans(spark, data_dir)) == Counter(
        compute_expected_summaries(as_bytes, 100)
    )
    expected_word_summaries = Counter(
        (*row[:3], row[4]) for row in compute_expected_summaries(as_words, 20)
    )
    assert (
        collect_row_counts(jobs.repeated_word_spans(spark, data_dir))
        == expected_word_summaries
    )
