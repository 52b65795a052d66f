"""Identify languages with unigram models that sum over all segmentations of a text.

Each language has its own probability distribution over a shared, fixed vocabulary of pieces. The distributions are
fitted by expectation maximisation (EM), and the forward algorithm computes a text's likelihood under each one.
"""

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendframe.frames import collect_bounded, create_small_dataframe
from lendframe.llm import chunks, ragged
from lendframe.llm.documents import limit_arrow_batches, staged, sanitize_text
from lendframe.llm.lattice import Lattice, PieceTrie

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 1000
# The model stores one value per (piece, language) pair and must fit in a single process's memory.
MAX_LANGUAGES = 1000

_PSEUDO_COUNT = 0.01
_LATTICE_CELLS = 1_000_000


@dataclass(frozen=True)
class LanguageModel:
    """Piece log probabilities with one column per language and a final uniform column for unknown languages."""

    languages: list[str]
    trie: PieceTrie
    log_probabilities: np.ndarray
    log_priors: np.ndarray


def fit_language_model(
    labelled_docs: DataFrame,
    pieces: Iterable[bytes],
    *,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model on the rows that have a ``lang`` label and at least one letter in ``text``.

    Priors are estimated from all such rows. Piece probabilities are fitted on at most ``documents_per_language``
    distinct, untruncated texts per language, sampled by text hash. If no rows qualify, the model has no languages.
    """
    if min(documents_per_language, iterations) < 1:
        raise ValueError("documents_per_language and iterations must be at least 1.")
    spark = labelled_docs.sparkSession
    trie = PieceTrie(pieces)
    valid_docs = (
        labelled_docs.select(
            F.col("lang").cast("string"), sanitize_text().alias("text")
        )
        .dropna()
        .filter(_has_letter())
    )
    stats_df = valid_docs.groupBy("lang").agg(
        F.count("*").alias("documents"),
        F.approx_count_distinct(_sampling_hash()).alias("texts"),
        F.min(_sampling_hash()).alias("lowest_draw"),
    )
    language_stats = sorted(collect_bounded(stats_df, MAX_LANGUAGES, "languages"))

    log_probabilities = _to_log_probabilities(
        np.ones((len(trie.pieces), len(language_stats) + 1))
    )
    if language_stats:
        thresholds = [
            (
                row.lang,
                language_id,
                row.lowest_draw + 2 * documents_per_language / max(row.texts, 1),
            )
            for language_id, row in enumerate(language_stats)
        ]
        candidates = _sample_candidates(
            valid_docs,
            create_small_dataframe(
                spark, thresholds, "lang string, language int, share double"
            ),
        )
        with (
            staged(candidates, "language-shortlist") as texts,
            staged(
                _count_chunks(
                    _sample_per_language(texts, documents_per_language), trie.cuts
                ),
                "language-chunks",
            ) as chunk_counts,
        ):
            for _ in range(iterations):
                expected_counts = _compute_expected_counts(
                    chunk_counts, trie, log_probabilities
                )
                log_probabilities = _to_log_probabilities(
                    expected_counts + _PSEUDO_COUNT
                )
    log_priors = _to_log_probabilities(
        np.array([*(row.documents for row in language_stats), 1])
    )
    return LanguageModel(
        [row.lang for row in language_stats], trie, log_probabilities, log_priors
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and ``score``, its posterior probability.

    The score is near 0 for text unlike any known language. The result is ``und`` with a score of 0 if the text is null
    or has no letters, or if the model has no languages. Ties are broken by language sort order. Prediction is per row,
    uses only ``text`` and needs no shuffle, so duplicate rows and null ids are preserved and empty input stays empty.
    """
    prediction = _predict_language(docs, model)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` (default: all model languages) with at least ``min_score``.

    Texts that are null or have no letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(_has_letter())
    prediction = _predict_language(docs, model)
    allowed_languages = model.languages if languages is None else list(languages)
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _has_letter() -> Column:
    # The pattern is anchored so that the search stops at the first letter.
    return F.coalesce(F.col("text").rlike(r"\A\P{L}*+\p{L}"), F.lit(False))


def _sampling_hash() -> Column:
    """Hash the text to a deterministic value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53


def _to_log_probabilities(counts: np.ndarray) -> np.ndarray:
    return np.log(counts / counts.sum(axis=0)).astype(np.float32)


def _sample_candidates(docs: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return the distinct texts whose hash is within their language's threshold, oversampling by about 2x."""
    hashed_docs = docs.join(F.broadcast(thresholds), "lang").withColumn(
        "draw", _sampling_hash()
    )
    return (
        hashed_docs.filter(F.col("draw") <= F.col("share"))
        .select("language", "draw", "text")
        .distinct()
    )


def _sample_per_language(candidates: DataFrame, sample_size: int) -> DataFrame:
    """Keep the ``sample_size`` lowest-hash texts per language. Only hashes are aggregated; texts stay distributed."""
    cutoff_hash = F.array_max(
        F.slice(F.sort_array(F.collect_list("draw")), 1, sample_size)
    )
    cutoffs = candidates.groupBy("language").agg(cutoff_hash.alias("last_draw"))
    return candidates.join(F.broadcast(cutoffs), "language").filter(
        F.col("draw") <= F.col("last_draw")
    )


def _count_chunks(sample: DataFrame, split_table: np.ndarray) -> DataFrame:
    def count_partition_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in ragged.iter_text_batches(batches, "text"):
            unique_chunks, codes, offsets = chunks.split(batch["text"], split_table)
            language_ids = np.repeat(
                batch["language"].to_numpy().astype(np.int64), np.diff(offsets)
            )
            flat_indices, counts = np.unique(
                language_ids * len(unique_chunks) + codes, return_counts=True
            )
            chunk = pa.array(unique_chunks, pa.binary()).take(
                flat_indices % len(unique_chunks)
            )
            yield pa.record_batch(
                {
                    "language": flat_indices // len(unique_chunks),
                    "chunk": chunk,
                    "count": counts,
                }
            )

    partial_counts = sample.select("language", "text").mapInArrow(
        count_partition_chunks, "language long, chunk binary, count long"
    )
    return partial_counts.groupBy("language", "chunk").agg(
        F.sum("count").alias("count")
    )


def _compute_expected_counts(
    chunk_counts: DataFrame, trie: PieceTrie, log_probabilities: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts per language over all segmentations under the current model (the E-step)."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        flat_log_probs = log_probabilities.ravel()
        totals = np.zeros(log_probabilities.size)
        for batch in ragged.iter_text_batches(batches, "chunk", _LATTICE_CELLS // 4):
            lattice = Lattice(batch["chunk"].to_pylist(), trie)
            flat_indices = (
                lattice.piece * log_probabilities.shape[1]
                + batch["language"].to_numpy()[lattice.string]
            )
            counts = (
                lattice.arc_posteriors(flat_log_probs[flat_indices])
                * batch["count"].to_numpy()[lattice.string]
            )
            np.add.at(totals, flat_indices, counts)
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_indices, "uses": totals[nonzero_indices]}
        )

    totals_df = (
        chunk_counts.mapInArrow(compute_partial_counts, "cell long, uses double")
        .groupBy("cell")
        .agg(F.sum("uses").alias("uses"))
    )
    sparse_counts = totals_df.toArrow()
    expected_counts = np.zeros(log_probabilities.size)
    expected_counts[sparse_counts["cell"].to_numpy()] = sparse_counts["uses"].to_numpy()
    return expected_counts.reshape(log_probabilities.shape)


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    if not model.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    limit_arrow_batches(docs)

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labels = pa.array([*model.languages, UNDETERMINED])
        likelihood_cache = chunks.ChunkCache(
            lambda uncached: _compute_chunk_log_likelihoods(uncached, model),
            8 * len(labels),
        )
        for texts in ragged.iter_text_batches(batches):
            unique_chunks, codes, offsets = chunks.split(texts, model.trie.cuts)
            chunk_log_likelihoods = np.frombuffer(
                b"".join(likelihood_cache(unique_chunks))
            ).reshape(-1, len(labels))
            log_joint = (
                np.column_stack(
                    [
                        ragged.segment_sums(column[codes], offsets)
                        for column in chunk_log_likelihoods.T
                    ]
                )
                + model.log_priors
            )
            score = np.exp(
                log_joint[:, :-1].max(axis=1) - np.logaddexp.reduce(log_joint, axis=1)
            )
            is_empty = np.diff(offsets) == 0
            predicted_ids = np.where(
                is_empty, len(model.languages), log_joint[:, :-1].argmax(axis=1)
            )
            yield pa.StructArray.from_arrays(
                [labels.take(predicted_ids), np.where(is_empty, 0, score)],
                ["lang_pred", "score"],
            )

    return predict(F.when(_has_letter(), sanitize_text()))


def _compute_chunk_log_likelihoods(
    strings: list[bytes], model: LanguageModel
) -> list[bytes]:
    """Return each string's per-language log-likelihoods, serialized as a row of doubles."""
    n_columns, rows = len(model.log_priors), []
    for batch_slice in ragged.iter_batch_slices(
        np.fromiter(map(len, strings), np.int64), _LATTICE_CELLS // max(n_columns, 4)
    ):
        log_likelihoods = Lattice(strings[batch_slice], model.trie).log_likelihoods(
            model.log_probabilities
        )
        rows += log_likelihoods.view(f"V{8 * n_columns}").ravel().tolist()
    return rows
