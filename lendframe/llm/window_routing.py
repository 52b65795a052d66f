"""Co-locate the identical windows of a corpus without shuffling one row per window.

A window's *seed* is its minimizer: the smallest hash of its shorter substrings. Identical windows have the same seed,
and adjacent windows usually share one, so they can be shuffled together as a single *segment*. Only segments whose seed
occurs more than once are shuffled. Hashes only determine a window's *route* (its partition key); a ``WindowMatcher``
checks equality after the shuffle.

Two kinds of skew from hot seeds are handled. Duplicate segments are combined map-side, and a seed with many distinct
segments is salted across multiple routes using each window's own hash.
"""

from collections.abc import Iterator
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lendframe.llm import ragged
from lendframe.llm.documents import (
    DOC_KEY_COLUMNS,
    select_with_keys,
    stage_dataframe,
    staged,
)
from lendframe.operators.joins import lookup_join
from lendframe.session import get_shuffle_partitions

SOURCE_KEY_COLUMNS = ["source_rank", "source_key"]

# Approximate cap on distinct segments per route. Including duplicates, the cap is _COPIES_PER_SEGMENT times as high.
SEGMENTS_PER_ROUTE = 1024
_COPIES_PER_SEGMENT = 64

_MAX_SEGMENT_WINDOWS = 256
_HASH_BATCH_WINDOWS = 100_000
_EXTRACT_BATCH_WINDOWS = 500_000
_MATCH_BATCH_WINDOWS = 100_000
_HOT_SEED_SAMPLE_FRACTION = 0.02
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

_POSITION_COLUMNS = [*DOC_KEY_COLUMNS, "start"]
_SOURCE_POSITION_COLUMNS = [*SOURCE_KEY_COLUMNS, "source_start"]
_SEGMENT_FIELDS = [
    ("doc_rank", pa.int64()),
    ("row_key", pa.int64()),
    ("start", pa.int32()),
    ("windows", pa.int32()),
]
_SEEDS_SCHEMA = pa.schema(
    [*_SEGMENT_FIELDS, ("seed", pa.int64()), ("uses", pa.int8()), ("zeros", pa.int8())]
)
_REPEATS_SCHEMA = pa.schema(
    [
        *_SEGMENT_FIELDS,
        *zip(_SOURCE_POSITION_COLUMNS, (pa.int64(), pa.int64(), pa.int32())),
    ]
)
_SHUFFLE_SCHEMA = pa.schema(
    [*_REPEATS_SCHEMA, ("route", pa.int64()), ("units", pa.binary())]
)


class WindowMatcher(Protocol):
    """Defines a window and how to match identical windows."""

    # Window and seed lengths, in symbols.
    window: int
    seed: int
    # Windows are compared as ``depth`` consecutive units of ``unit_type``.
    depth: int
    unit_type: type

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as sequences of unsigned integers and return the values and offsets."""

    def units(self, symbols: np.ndarray) -> np.ndarray:
        """Return the comparison unit that starts at each symbol."""

    def previous(
        self, units: np.ndarray, starts: np.ndarray, routes: np.ndarray
    ) -> np.ndarray:
        """For each window, return the index of the closest preceding identical window on the same route, or -1."""


def find_repeated_windows(
    docs: DataFrame, matcher: WindowMatcher, segments_per_route: int
) -> DataFrame:
    """Return each window that has an earlier occurrence exactly once, grouped into consecutive runs.

    In each row, ``windows`` consecutive windows from ``start`` in document ``DOC_KEY_COLUMNS`` match those from
    ``source_start`` in document ``SOURCE_KEY_COLUMNS``. Occurrences are ordered by ``DOC_KEY_COLUMNS``, then ``start``.
    """
    texts = select_with_keys(docs, F.col("text").cast("binary"))
    with staged(
        texts.mapInArrow(
            partial(_find_seeds, matcher), from_arrow_schema(_SEEDS_SCHEMA)
        ),
        "seeds",
    ) as seeds:
        candidates = stage_dataframe(
            _select_candidate_segments(seeds, matcher, segments_per_route), "segments"
        )
    return (
        texts.dropDuplicates(DOC_KEY_COLUMNS)
        .join(candidates, DOC_KEY_COLUMNS)
        .mapInArrow(
            partial(_route_segments, matcher), from_arrow_schema(_SHUFFLE_SCHEMA)
        )
        .repartition("route")
        .sortWithinPartitions("route", *_POSITION_COLUMNS)
        .mapInArrow(
            partial(_match_windows, matcher), from_arrow_schema(_REPEATS_SCHEMA)
        )
    )


def rolling_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``length`` values by repeatedly doubling the hashed span."""
    hashes = values.astype(np.uint64)
    for level, step in enumerate(_doubling_steps(length)):
        mixed = hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, level + 1, 2**64))
        mixed ^= mixed >> np.uint64(32)
        mixed += hashes[step:]
        hashes = mixed
    return hashes


def _doubling_steps(length: int) -> list[int]:
    """Return the offsets at which to combine overlapping spans to grow them from size 1 to ``length``."""
    return [
        min(2**level, length - 2**level) for level in range((length - 1).bit_length())
    ]


def _find_seeds(
    matcher: WindowMatcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's segments and seeds. Long texts are hashed in overlapping chunks to keep arrays small."""
    for batch in ragged.iter_text_batches(batches, "text"):
        symbols, offsets = matcher.symbols(batch["text"])
        for chunk_start in range(0, len(symbols), _HASH_BATCH_WINDOWS):
            chunk = symbols[
                chunk_start : chunk_start + _HASH_BATCH_WINDOWS + matcher.window - 1
            ]
            rows, *columns = _split_into_segments(matcher, chunk, offsets - chunk_start)
            yield pa.record_batch(
                [*batch.select(DOC_KEY_COLUMNS).take(rows).columns, *columns],
                schema=_SEEDS_SCHEMA,
            )


def _split_into_segments(
    matcher: WindowMatcher, symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each segment's row index, start, window count, seed, seed use count and content hash trailing zeros."""
    hashes_per_window = matcher.window - matcher.seed + 1
    seeds = hashes = rolling_hashes(symbols, matcher.seed) * np.uint64(_HASH_MULTIPLIER)
    for step in _doubling_steps(hashes_per_window):
        seeds = np.minimum(seeds[:-step], seeds[step:])

    is_start = ragged.run_start_mask(seeds)
    is_start[offsets[(offsets >= 0) & (offsets < len(is_start))]] = True
    bounds = ragged.run_offsets(is_start)
    split_counts = (np.diff(bounds) - 1) // _MAX_SEGMENT_WINDOWS
    is_start[
        np.repeat(bounds[:-1], split_counts)
        + _MAX_SEGMENT_WINDOWS * ragged.range_indices(1, split_counts)
    ] = True

    bounds = ragged.run_offsets(is_start)
    rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
    ends = np.minimum(bounds[1:], offsets[rows + 1] - matcher.window + 1)
    # If the seed is unchanged after its substring leaves the window, it recurs within the segment, as in periodic text.
    use_counts = np.ones(len(rows), np.int8)
    exit_positions = np.flatnonzero(hashes[: len(seeds)][:-1] == seeds[:-1])
    use_counts[
        np.searchsorted(bounds, exit_positions[~is_start[exit_positions + 1]], "right")
        - 1
    ] = 2

    is_valid = bounds[:-1] < ends
    starts = bounds[:-1][is_valid]
    ends = ends[is_valid]
    rows = rows[is_valid]
    prefix_sums = np.cumulative_sum(hashes, include_initial=True)
    content_hashes = (
        prefix_sums[ends + hashes_per_window - 1] - prefix_sums[starts]
    ) >> np.uint64(16)
    trailing_zeros = np.bitwise_count(~content_hashes & (content_hashes - np.uint64(1)))
    return (
        rows,
        starts - offsets[rows],
        ends - starts,
        seeds[starts].view(np.int64),
        use_counts[is_valid],
        trailing_zeros,
    )


def _select_candidate_segments(
    seeds: DataFrame, matcher: WindowMatcher, segments_per_route: int
) -> DataFrame:
    """Collect each document's segments whose seed occurs more than once, along with the seed's number of routes."""
    # Estimate distinct segments from the maximum trailing zero count (Flajolet-Martin). This only affects load balance.
    approx_distinct = F.least(F.sum("uses"), F.pow(2, F.max("zeros")))
    combined_count = F.least(
        F.sum("uses"), approx_distinct * get_shuffle_partitions(seeds.sparkSession)
    )
    load_factor = (
        F.greatest(approx_distinct, combined_count / _COPIES_PER_SEGMENT)
        / segments_per_route
    )
    # Salting turns each window into its own segment, so scale by the average number of windows per segment.
    windows_per_segment = (matcher.window - matcher.seed + 2) / 2
    num_routes = F.when(
        load_factor > 1, F.ceil(load_factor * windows_per_segment)
    ).otherwise(1)
    seed_stats = seeds.groupBy("seed").agg(
        F.sum("uses").alias("uses"), num_routes.alias("routes")
    )
    repeated_seeds = stage_dataframe(
        seed_stats.where(F.col("uses") > 1).drop("uses"), "repeated-seeds"
    )
    sample = seeds.sample(_HOT_SEED_SAMPLE_FRACTION, seed=0)
    return (
        lookup_join(
            seeds, repeated_seeds, "seed", row_id="row_key, start", hot_keys_of=sample
        )
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.collect_set(F.struct("start", "windows", "seed", "routes")).alias(
                "segments"
            )
        )
    )


def _route_segments(
    matcher: WindowMatcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign a route to each distinct segment, or to each distinct window if the seed is salted."""
    segment_combiner = _SegmentCombiner()
    window_combiner = _SegmentCombiner()

    def assign_routes(segments: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        is_salted = segments["routes"].to_numpy() > 1
        yield _to_shuffle_batch(
            segments.filter(~is_salted).rename_columns({"seed": "route"})
        )
        for windows in _explode_windows(matcher, segments.filter(is_salted)):
            yield from map(_to_shuffle_batch, window_combiner.add(windows))

    for duplicates, flushed in map(
        segment_combiner.add, _extract_segments(matcher, batches)
    ):
        yield _to_shuffle_batch(duplicates)
        yield from assign_routes(flushed)
    for segments in segment_combiner.held:
        yield from assign_routes(segments)
    yield from map(_to_shuffle_batch, window_combiner.held)


class _SegmentCombiner:
    """Map-side combiner that buffers a segment while duplicates keep arriving, so each task emits a hot segment once."""

    def __init__(self) -> None:
        self.held: list[pa.RecordBatch] = []

    def add(self, batch: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        """Add a batch and return the duplicates (already matched, so any route works) and the segments without any."""
        segments = pa.concat_batches([*self.held, batch])
        content_ids = segments["units"].dictionary_encode().indices.to_numpy()
        order = np.lexsort(
            [
                *(segments[name].to_numpy() for name in reversed(_POSITION_COLUMNS)),
                content_ids,
            ]
        )
        is_first = ragged.run_start_mask(content_ids[order])
        dup_idx = np.flatnonzero(~is_first)
        has_duplicates = np.diff(ragged.run_offsets(is_first)) > 1

        self.held = [segments.take(order[is_first][has_duplicates])]
        duplicates = _build_repeats_batch(
            segments,
            order[dup_idx],
            0,
            segments["windows"].take(order[dup_idx]),
            order[dup_idx - 1],
            0,
        )
        return duplicates.append_column("route", duplicates["row_key"]), segments.take(
            order[is_first][~has_duplicates]
        )


def _extract_segments(
    matcher: WindowMatcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Explode each document's ``segments`` into one row per segment and attach its units."""
    for batch in ragged.iter_text_batches(batches, "text"):
        symbols, offsets = matcher.symbols(batch["text"])
        fields, rows = ragged.from_lists(batch["segments"])
        segments = pa.record_batch(
            {**{name: batch[name].take(rows) for name in DOC_KEY_COLUMNS}, **fields}
        )
        units = matcher.units(symbols)
        starts = offsets[rows] + fields["start"]
        for batch_slice in ragged.iter_batch_slices(
            fields["windows"], _EXTRACT_BATCH_WINDOWS
        ):
            lengths = fields["windows"][batch_slice] + matcher.depth - 1
            content = ragged.to_binary(
                units[ragged.range_indices(starts[batch_slice], lengths)],
                ragged.lengths_to_offsets(lengths),
            )
            yield segments[batch_slice].append_column("units", content)


def _explode_windows(
    matcher: WindowMatcher, segments: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Explode segments into single-window segments, each routed by its seed salted with the window's hash."""
    for batch_slice in ragged.iter_batch_slices(
        segments["windows"].to_numpy(), _MATCH_BATCH_WINDOWS
    ):
        units, starts, segment_idx, positions = _locate_windows(
            matcher, segments[batch_slice]
        )
        parent = segments[batch_slice].drop_columns("units").take(segment_idx)
        window_hashes = (
            rolling_hashes(units, matcher.depth)[starts] >> np.uint64(1)
        ).view(np.int64)
        content = np.lib.stride_tricks.sliding_window_view(units, matcher.depth)[starts]
        yield pa.record_batch(
            {
                **{name: parent[name] for name in DOC_KEY_COLUMNS},
                "start": parent["start"].to_numpy() + positions,
                "windows": np.ones(len(starts), np.int32),
                "route": parent["seed"].to_numpy()
                ^ (window_hashes % parent["routes"].to_numpy()),
                "units": ragged.to_binary(
                    content.ravel(), matcher.depth * np.arange(len(starts) + 1)
                ),
            }
        )


def _to_shuffle_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Conform repeats (no units) or segments (no source yet) to the shuffle schema, null-filling missing columns."""
    columns = [
        rows[name] if name in rows.schema.names else pa.nulls(len(rows))
        for name in _SHUFFLE_SCHEMA.names
    ]
    return pa.record_batch(columns, schema=_SHUFFLE_SCHEMA)


def _match_windows(
    matcher: WindowMatcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Match windows per route in corpus order. An unfinished route carries over only segments with first-seen windows."""
    carryover = pa.RecordBatch.from_pylist([], _SHUFFLE_SCHEMA)
    for batch in batches:
        yield batch.filter(batch["units"].is_null()).select(_REPEATS_SCHEMA.names)
        incoming = batch.filter(batch["units"].is_valid()).cast(_SHUFFLE_SCHEMA)
        for batch_slice in ragged.iter_batch_slices(
            incoming["windows"].to_numpy(), _MATCH_BATCH_WINDOWS
        ):
            segments = pa.concat_batches([carryover, incoming[batch_slice]])
            units, starts, segment_idx, positions = _locate_windows(matcher, segments)
            routes = np.cumsum(ragged.run_start_mask(segments["route"].to_numpy()))[
                segment_idx
            ]
            previous_idx = matcher.previous(units, starts, routes)

            dup_idx = np.flatnonzero(
                (previous_idx >= 0) & (segment_idx >= len(carryover))
            )
            source_idx = previous_idx[dup_idx]
            ranks = np.arange(len(dup_idx))
            runs = ragged.run_offsets(
                ragged.run_start_mask(
                    dup_idx - ranks,
                    source_idx - ranks,
                    segment_idx[dup_idx],
                    segment_idx[source_idx],
                )
            )
            dup_idx = dup_idx[runs[:-1]]
            source_idx = source_idx[runs[:-1]]
            yield _build_repeats_batch(
                segments,
                segment_idx[dup_idx],
                positions[dup_idx],
                np.diff(runs),
                segment_idx[source_idx],
                positions[source_idx],
            )
            carryover = segments.take(
                np.unique(segment_idx[(previous_idx < 0) & (routes == routes[-1])])
            )


def _locate_windows(
    matcher: WindowMatcher, segments: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    """Return the flattened units and each window's start offset, segment index and position within its segment."""
    data, offsets = ragged.from_binary(segments["units"])
    units = data.view(matcher.unit_type)
    window_counts = segments["windows"].to_numpy()
    segment_idx = ragged.parent_indices(window_counts)
    positions = ragged.range_indices(0, window_counts)
    return (
        units,
        (offsets // units.itemsize)[segment_idx] + positions,
        segment_idx,
        positions,
    )


def _build_repeats_batch(
    segments: pa.RecordBatch, rows, offsets, run_lengths, source_rows, source_offsets
) -> pa.RecordBatch:
    """Build a batch that pairs the window runs at ``offsets`` in segments ``rows`` with their matching source runs."""

    def get_position_columns(indices: np.ndarray, offset: np.ndarray | int) -> list:
        return [
            *segments.select(DOC_KEY_COLUMNS).take(indices).columns,
            segments["start"].to_numpy()[indices] + offset,
        ]

    return pa.record_batch(
        [
            *get_position_columns(rows, offsets),
            run_lengths,
            *get_position_columns(source_rows, source_offsets),
        ],
        schema=_REPEATS_SCHEMA,
    )
