"""Test language identification, including forward-backward probabilities and held-out accuracy."""

import math
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendframe.llm import jobs
from lendframe.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from lendframe.llm.lattice import Lattice, PieceTrie
from tests.llm import support
from tests.llm.support import make_partitioned_df, generate_text, collect_row_counts

LABELLED_DOCUMENTS_DDL = "doc_id long, text string, lang string"
PIECES = [b"ab", b"ba", b"aba", b"abab", b" a", b"xy", b"xyz"]


def enumerate_segmentations(text, pieces):
    if not text:
        yield []
    for piece_id, piece in enumerate(pieces):
        if text.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(text[len(piece) :], pieces)
            )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, generate_text(1, 300, "abc"), "abc"),
        (2, generate_text(2, 300, "xyz"), "xyz"),
    ]
    invalid_rows = [(3, None, "null"), (4, "123", "digits"), (5, "unlabelled", None)]
    return fit_language_model(
        make_partitioned_df(
            spark, [*rows, *rows, *invalid_rows], LABELLED_DOCUMENTS_DDL
        ),
        PIECES,
    )


def test_forward_backward_matches_brute_force():
    trie = PieceTrie(PIECES)
    texts = [b"abababa", b"a", b"xyz ababq", b"\xff"]
    log_probs = np.log(np.random.default_rng(0).random((len(trie.pieces), 2)))
    lattice = Lattice(texts, trie)
    log_likelihoods = lattice.log_likelihoods(log_probs)
    posteriors = lattice.arc_posteriors(log_probs[lattice.piece, 0])
    for i, text in enumerate(texts):
        segmentations = list(enumerate_segmentations(text, trie.pieces))
        segmentation_probs = np.array(
            [np.exp(log_probs[piece_ids].sum(axis=0)) for piece_ids in segmentations]
        )
        assert log_likelihoods[i] == pytest.approx(
            np.log(segmentation_probs.sum(axis=0))
        )
        weighted_counts = sum(
            prob * np.bincount(piece_ids, minlength=len(log_probs))
            for piece_ids, prob in zip(segmentations, segmentation_probs[:, 0])
        )
        arc_mask = lattice.string == i
        assert np.bincount(
            lattice.piece[arc_mask], posteriors[arc_mask], len(log_probs)
        ) == pytest.approx(weighted_counts / segmentation_probs[:, 0].sum())


def test_identifies_languages_of_edge_case_texts(spark, model):
    expected_lang_by_text = {
        generate_text(7, 20, "abc"): "abc",
        generate_text(8, 30_000, "xyz"): "xyz",
        "ab" * 5000: "abc",
        "123 " * 3 + "zyx " * 200: "xyz",
        "12 + 3 🙂": "und",
        "": "und",
        None: "und",
    }
    docs = support.with_conflicting_columns(
        make_partitioned_df(
            spark, [(None, text) for text in expected_lang_by_text] * 2
        ),
        "score",
    )
    result = identify_languages(docs, model).collect()
    assert model.languages == ["abc", "xyz"]
    assert len(result) == 2 * len(expected_lang_by_text)
    for row in result:
        assert row.lang_pred == expected_lang_by_text[
            row.text
        ] and support.preserves_conflicting_columns(row)
        assert math.isclose(row.score, row.lang_pred != "und", abs_tol=1e-6)
    assert identify_languages(make_partitioned_df(spark, []), model).collect() == []


def test_filter_drops_unknown_and_unselected_languages(spark, model):
    docs = make_partitioned_df(
        spark,
        [
            (1, "abba cab"),
            (2, "xyzzy zyx"),
            (3, "совсем другой язык"),
            (4, "42"),
            (5, None),
        ],
    )
    assert set(collect_row_counts(filter_by_language(docs, model), "doc_id")) == {
        (1,),
        (2,),
    }
    assert (
        filter_by_language(docs, model, languages=["xyz"]).collect()
        == docs.filter("doc_id = 2").collect()
    )


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(spark):
    empty_model = fit_language_model(
        make_partitioned_df(spark, [], LABELLED_DOCUMENTS_DDL), PIECES
    )
    docs = make_partitioned_df(spark, [(1, "abc"), (2, "42")])
    assert collect_row_counts(
        identify_languages(docs, empty_model), "lang_pred", "score"
    ) == {("und", 0.0): 2}
    assert collect_row_counts(filter_by_language(docs, empty_model), "doc_id") == {
        (1,): 1
    }


def test_fit_samples_lowest_hashes_across_partitions_and_computes_priors_from_all_rows(
    spark,
):
    rows = [
        (doc_id, generate_text(doc_id, 30, alphabet), alphabet)
        for alphabet in ("abc", "xyz")
        for doc_id in range(60)
    ]
    docs = make_partitioned_df(spark, [*rows, *[rows[0]] * 59], LABELLED_DOCUMENTS_DDL)
    sorted_by_hash = sorted(
        docs.select("*", F.xxhash64("text")).distinct().collect(),
        key=lambda row: row[3] % 2**64,
    )
    expected_sample = [
        row[:3]
        for lang in ("abc", "xyz")
        for row in [row for row in sorted_by_hash if row.lang == lang][:20]
    ]

    sampled_model = fit_language_model(
        docs.repartition(7), PIECES, documents_per_language=20, iterations=1
    )
    expected_model = fit_language_model(
        make_partitioned_df(spark, expected_sample, LABELLED_DOCUMENTS_DDL),
        PIECES,
        iterations=1,
    )
    assert sampled_model.log_probabilities == pytest.approx(
        expected_model.log_probabilities
    )
    assert np.exp(sampled_model.log_priors) == pytest.approx(
        np.array([119, 60, 1]) / 180, rel=1e-5
    )


def test_held_out_accuracy_without_label_leakage(spark, training_dir, tmp_path):
    docs = jobs.read_corpus_table(spark, training_dir, "documents")
    true_labels = {
        row.doc_id: row.lang for row in docs.select("doc_id", "lang").collect()
    }
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    corrupted_labels = F.when(F.col("doc_id").isin(held_out_ids), "wrong").otherwise(
        F.col("lang")
    )
    docs.withColumn("lang", corrupted_labels).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    result = jobs.document_languages(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in result if row.held_out} == held_out_ids
    assert all(0 <= row.score <= 1 and row.lang_pred != "wrong" for row in result)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in result if row.held_out]
        )
        >= 0.98
    )
