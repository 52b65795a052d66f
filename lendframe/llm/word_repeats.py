"""Remove repeated word spans by compacting the De Bruijn graph of the corpus.

Each window of ``k`` words is an edge from the node for its first ``k - 1`` words to the node for its last ``k - 1``,
and a document is a walk through the graph. Identical edges are shuffled to the same task, which links each occurrence
to the previous one. When a walk enters and leaves a node along the same edges as the earlier walk, a join on that node
merges the two segments into one path. Nodes are hashes and can collide, so each path is finally verified against the
words at its source position.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendframe.llm import ragged
from lendframe.llm.documents import (
    DOC_KEY_COLUMNS,
    select_with_keys,
    pack_documents,
    stage_dataframe,
    staged,
    unpack_documents,
)
from lendframe.llm.window_routing import (
    SEGMENTS_PER_ROUTE,
    SOURCE_KEY_COLUMNS,
    find_repeated_windows,
    rolling_hashes,
)
from lendframe.llm.words import Words, split_words

_PATHS_PER_READ = 10_000
_DIGEST_BYTES = 16


class EdgeMatcher:
    """Matches word windows as graph edges, i.e. pairs of consecutive nodes."""

    depth = 2
    unit_type = np.uint64

    def __init__(self, min_words: int):
        self.window = min_words
        self.seed = max(min_words * 3 // 10, 1)

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        return words.hashes(), words.offsets

    def units(self, symbols: np.ndarray) -> np.ndarray:
        return rolling_hashes(symbols, self.window - 1)

    def previous(
        self, units: np.ndarray, starts: np.ndarray, routes: np.ndarray
    ) -> np.ndarray:
        tails, heads = units[starts], units[starts + 1]
        order = np.lexsort([heads, tails])
        duplicate_indices = np.flatnonzero(
            ~ragged.run_start_mask(tails[order], heads[order], routes[order])
        )
        previous = np.full(len(starts), -1)
        previous[order[duplicate_indices]] = order[duplicate_indices - 1]
        return previous


def remove_repeated_words(
    docs: DataFrame,
    *,
    min_words: int = 20,
    segments_per_route: int = SEGMENTS_PER_ROUTE,
) -> DataFrame:
    """Add ``n_words``, ``removed`` (the maximal word ranges covered by repeats) and ``kept`` (the remaining words).

    A repeat is a window of ``min_words`` words that also occurs earlier, either under a smaller ``doc_id`` or in the
    same text, where the two may overlap. Words are split on ASCII whitespace, compared without normalization, and
    joined by single spaces in ``kept``. Repeats are detected in the original input, not in the text left after removal.

    A null text has no words. Null ids sort last, and different texts with the same id are ordered by hash. Rows with
    the same id and text count as one document: each gets the same result, and they are not repeats of each other.
    ``segments_per_route`` only affects load balancing.
    """
    if min_words < 2:
        raise ValueError("An edge has at least two words.")
    with staged(
        find_repeated_windows(docs, EdgeMatcher(min_words), segments_per_route),
        "repeated-edges",
    ) as edge_runs:
        paths = stage_dataframe(
            _with_source_digests(compact_paths(edge_runs, min_words), docs),
            "repeated-paths",
        )

    remove_spans_udf = F.arrow_udf(
        _verify_and_remove_spans,
        "n_words long, removed array<struct<start: long, end: long>>, kept binary",
    )
    text = F.col("document.text").cast("binary")
    result = (
        pack_documents(docs)
        .join(paths, DOC_KEY_COLUMNS, "left")
        .withColumn("cut", remove_spans_udf(text, "paths"))
    )
    kept_text = F.col("cut.kept").cast("string")
    return unpack_documents(
        result,
        n_words=F.col("cut.n_words"),
        removed=F.col("cut.removed"),
        kept=kept_text,
    )


def compact_paths(edge_runs: DataFrame, min_words: int) -> DataFrame:
    """Merge runs of repeated edges into maximal paths that follow their source, with their length in ``words``."""
    path_keys = [*DOC_KEY_COLUMNS, *SOURCE_KEY_COLUMNS, "shift"]
    shifted = edge_runs.withColumn("shift", F.col("source_start") - F.col("start"))
    outgoing = shifted.select(
        *path_keys, F.col("start").alias("node"), F.lit(True).alias("left")
    )
    incoming = shifted.select(
        *path_keys,
        (F.col("start") + F.col("windows")).alias("node"),
        F.lit(True).alias("entered"),
    )

    # Nodes with both an incoming and an outgoing run are interior. The rest alternate between path start and path end.
    endpoints = outgoing.join(incoming, [*path_keys, "node"], "full").filter(
        F.col("left").isNull() | F.col("entered").isNull()
    )
    last_node = F.lead("node").over(Window.partitionBy(*path_keys).orderBy("node"))
    return (
        endpoints.withColumn("words", last_node - F.col("node") + min_words - 1)
        .filter("left")
        .select(
            *DOC_KEY_COLUMNS,
            F.col("node").alias("start"),
            "words",
            *SOURCE_KEY_COLUMNS,
            (F.col("node") + F.col("shift")).alias("source_start"),
        )
    )


def _with_source_digests(paths: DataFrame, docs: DataFrame) -> DataFrame:
    """Collect ``paths`` per document, each with a digest of its source word span."""
    row_number = F.row_number().over(
        Window.partitionBy(*SOURCE_KEY_COLUMNS).orderBy(*DOC_KEY_COLUMNS, "start")
    )
    requests = (
        paths.withColumn("read", F.floor(row_number / _PATHS_PER_READ))
        .groupBy(*SOURCE_KEY_COLUMNS, "read")
        .agg(
            F.collect_list(
                F.struct(*DOC_KEY_COLUMNS, "start", "words", "source_start")
            ).alias("paths")
        )
    )
    sources = (
        select_with_keys(docs, F.col("text").cast("binary"))
        .toDF(*SOURCE_KEY_COLUMNS, "text")
        .dropDuplicates(SOURCE_KEY_COLUMNS)
    )
    return (
        sources.join(requests, SOURCE_KEY_COLUMNS)
        .select("text", "paths")
        .mapInArrow(
            _compute_source_digests,
            "doc_rank long, row_key long, start int, words int, digest binary",
        )
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.collect_list(F.struct("start", "words", "digest")).alias("paths"))
    )


def _hash_spans(
    words: Words, row_indices: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    flat_starts = words.offsets[row_indices] + starts
    spans = words.joined(flat_starts, flat_starts + lengths)
    return pa.array(
        [hashlib.blake2b(span, digest_size=_DIGEST_BYTES).digest() for span in spans],
        pa.binary(),
    )


def _compute_source_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in ragged.iter_text_batches(batches, "text"):
        paths, row_indices = ragged.from_lists(batch["paths"])
        digests = _hash_spans(
            split_words(batch["text"]),
            row_indices,
            paths.pop("source_start"),
            paths["words"],
        )
        yield pa.record_batch({**paths, "digest": digests})


def _verify_and_remove_spans(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    record_batches = (
        pa.record_batch(list(columns), ["text", "paths"]) for columns in batches
    )
    for batch in ragged.iter_text_batches(record_batches, "text"):
        words = split_words(batch["text"])
        paths, row_indices = ragged.from_lists(batch["paths"])
        is_verified = (
            _hash_spans(words, row_indices, paths["start"], paths["words"]).to_numpy(
                zero_copy_only=False
            )
            == paths["digest"]
        )
        starts = paths["start"][is_verified]
        is_removed, removed_spans = ragged.merge_spans(
            row_indices[is_verified],
            starts,
            starts + paths["words"][is_verified],
            words.offsets,
        )

        word_sizes = np.diff(words.bounds)
        kept_offsets = ragged.lengths_to_offsets(np.where(is_removed, 0, word_sizes))[
            words.offsets
        ]
        with_trailing_space = ragged.to_binary(
            words.data[np.repeat(~is_removed, word_sizes)], kept_offsets
        )
        columns = [
            np.diff(words.offsets),
            removed_spans,
            pc.binary_slice(with_trailing_space, 0, -1),
        ]
        yield pa.StructArray.from_arrays(columns, ["n_words", "removed", "kept"])
