"""Deduplicate byte substrings using a suffix sort whose depth is limited to the minimum repeat length.

Suffixes are partitioned so that those sharing their first ``min_bytes`` bytes go to the same task. Each task runs a
most-significant-digit (MSD) radix sort to that depth. The suffixes that remain tied are exactly the repeated windows,
since the sort compares bytes rather than hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendframe.llm import ragged
from lendframe.llm.documents import (
    DOC_KEY_COLUMNS,
    pack_documents,
    stage_dataframe,
    unpack_documents,
)
from lendframe.llm.window_routing import SEGMENTS_PER_ROUTE, find_repeated_windows

_DIGIT_BYTES = 8


class SuffixSorter:
    """Finds duplicate byte windows using a depth-limited radix sort of the suffixes starting at each window."""

    unit_type = np.uint8

    def __init__(self, min_bytes: int):
        self.window = self.depth = min_bytes
        self.seed = max(min_bytes * 8 // 25, 1)

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return ragged.from_binary(texts)

    def units(self, symbols: np.ndarray) -> np.ndarray:
        return symbols

    def previous(
        self, units: np.ndarray, starts: np.ndarray, routes: np.ndarray
    ) -> np.ndarray:
        suffixes, is_bucket_start = find_matching_suffixes(
            units, starts, ragged.run_start_mask(routes), self.depth
        )
        previous = np.full(len(starts), -1)
        duplicate_idx = np.flatnonzero(~is_bucket_start)
        previous[suffixes[duplicate_idx]] = suffixes[duplicate_idx - 1]
        return previous


def remove_repeated_bytes(
    docs: DataFrame,
    *,
    min_bytes: int = 100,
    segments_per_route: int = SEGMENTS_PER_ROUTE
) -> DataFrame:
    """Add the columns ``removed`` (maximal byte ranges covered by repeats) and ``kept`` (the remaining UTF-8 bytes).

    A repeat is a substring of length ``min_bytes`` that also occurs under a smaller ``doc_id`` or at an earlier offset
    in the same text, possibly overlapping. Matches are found on the original input and never span documents. A removed
    range may split a multi-byte character, so ``kept`` is binary.

    Null text is treated as empty. Null ids sort last, and different texts with the same id are ordered by hash. Rows
    with the same id and text count as one document: they get the same result and are not repeats of each other.
    ``segments_per_route`` only affects load balancing.
    """
    if min_bytes < 1:
        raise ValueError("A repeat has at least one byte.")
    repeats = find_repeated_windows(docs, SuffixSorter(min_bytes), segments_per_route)
    span = F.struct(
        "start", (F.col("start") + F.col("windows") + min_bytes - 1).alias("end")
    )
    spans = stage_dataframe(
        repeats.groupBy(*DOC_KEY_COLUMNS).agg(F.collect_list(span).alias("spans")),
        "repeated-bytes",
    )

    remove_spans_udf = F.arrow_udf(
        _remove_spans, "removed array<struct<start: long, end: long>>, kept binary"
    )
    text = F.coalesce(F.col("document.text").cast("binary"), F.lit(b""))
    has_repeats = F.col("spans").isNotNull()
    result = (
        pack_documents(docs)
        .join(spans, DOC_KEY_COLUMNS, "left")
        .withColumn("cut", remove_spans_udf(F.when(has_repeats, text), "spans"))
    )
    return unpack_documents(
        result,
        removed=F.col("cut.removed"),
        kept=F.when(has_repeats, F.col("cut.kept")).otherwise(text),
    )


def find_matching_suffixes(
    data: np.ndarray, starts: np.ndarray, is_bucket_start: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each bucket's suffixes by their first ``depth`` bytes and return those that share that prefix with another.

    ``is_bucket_start`` marks the first suffix of each bucket. Returns stably sorted indices into ``starts`` and a mask
    marking the start of each group of matches. A suffix is pruned as soon as its bucket becomes a singleton.
    """
    padded = np.append(data, np.zeros(_DIGIT_BYTES, np.uint8))
    digit_at = np.ndarray(len(data), ">u8", padded, strides=1).astype("<u8")
    digit_at >>= np.uint64(8 * max(_DIGIT_BYTES - depth, 0))
    last_offset = max(depth - _DIGIT_BYTES, 0)

    suffixes, starts, is_bucket_start = _drop_singletons(
        np.arange(len(starts)), starts, is_bucket_start
    )
    for offset in [*range(0, last_offset, _DIGIT_BYTES), last_offset]:
        digits = digit_at[offset:][starts]
        mismatches = np.flatnonzero(ragged.run_start_mask(digits) > is_bucket_start)
        if not len(mismatches):
            continue
        bucket_offsets = ragged.run_offsets(is_bucket_start)
        buckets_to_split = np.searchsorted(bucket_offsets, mismatches, "right") - 1
        buckets_to_split = buckets_to_split[ragged.run_start_mask(buckets_to_split)]
        sizes = bucket_offsets[buckets_to_split + 1] - bucket_offsets[buckets_to_split]
        rows = ragged.range_indices(bucket_offsets[buckets_to_split], sizes)
        # NumPy uses radix sort for 16-bit keys, so split each digit into four keys and its bucket index into two.
        sort_keys = [
            digits[rows].view("<u2").reshape(-1, 4),
            ragged.parent_indices(sizes).astype("<u4").view("<u2").reshape(-1, 2),
        ]
        sorted_rows = rows[np.lexsort(np.hstack(sort_keys).T)]
        is_bucket_start[rows] |= ragged.run_start_mask(digits[sorted_rows])
        suffixes[rows], starts[rows] = suffixes[sorted_rows], starts[sorted_rows]
        suffixes, starts, is_bucket_start = _drop_singletons(
            suffixes, starts, is_bucket_start
        )
    return suffixes, is_bucket_start


def _drop_singletons(
    suffixes: np.ndarray, starts: np.ndarray, is_bucket_start: np.ndarray
) -> tuple[np.ndarray, ...]:
    is_tied = ~(is_bucket_start & np.roll(is_bucket_start, -1))
    return suffixes[is_tied], starts[is_tied], is_bucket_start[is_tied]


def _remove_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    record_batches = (
        pa.record_batch(list(columns), ["text", "spans"]) for columns in batches
    )
    for batch in ragged.iter_text_batches(record_batches, "text"):
        data, offsets = ragged.from_binary(batch["text"])
        spans, rows = ragged.from_lists(batch["spans"])
        is_removed, removed_spans = ragged.merge_spans(
            rows, spans["start"], spans["end"], offsets
        )
        kept_bytes = ragged.to_binary(
            data[~is_removed],
            ragged.lengths_to_offsets(ragged.segment_sums(~is_removed, offsets)),
        )
        yield pa.StructArray.from_arrays(
            [removed_spans, kept_bytes], ["removed", "kept"]
        )
