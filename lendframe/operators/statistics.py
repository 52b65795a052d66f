"""Exact column statistics for fitting: moments, interpolated quantiles and category counts.

Spark's exact ``percentile`` collects a column's distinct values in a single task. This module instead finds the values
at the target ranks by iterative histogram refinement, which takes a few scans for all columns and no large shuffle.
"""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendframe.errors import TrainingDataError
from lendframe.frames import create_small_dataframe
from lendframe.functions.columns import alias_columns
from lendframe.session import run_concurrently

# Each scan splits an interval into this many buckets, until it is small enough to group by exact value.
HISTOGRAM_BUCKETS = 2048
LISTABLE_VALUES = 50_000


@dataclass(frozen=True)
class NumericSummary:
    """Statistics for a numeric column: non-null count, null count, moments and the values at selected ranks.

    With ``filled=True``, a statistic describes the column after median imputation. It is derived from the stored
    statistics, so the imputed column never has to be scanned.
    """

    count: int
    nulls: int
    mean: float
    variance: float
    ranked: dict[int, float]

    @property
    def median(self) -> float:
        """The median, or 0 if the column has no non-null values."""
        return self.quantile(0.5) if self.count else 0.0

    def quantile(self, share: float, filled: bool = False) -> float:
        """Return the quantile, linearly interpolated between the two nearest values."""
        imputed_count = self.nulls if filled else 0
        median_rank = self.count // 2

        def get_value_at_rank(rank: int) -> float:
            if median_rank <= rank < median_rank + imputed_count:
                return self.median
            return self.ranked[rank if rank < median_rank else rank - imputed_count]

        position = share * (self.count + imputed_count - 1)
        lower = get_value_at_rank(math.floor(position))
        upper = get_value_at_rank(math.ceil(position))
        return lower + (upper - lower) * (position % 1)

    def moments(self, filled: bool = False) -> tuple[float, float]:
        """Return the mean and the population standard deviation."""
        if not (filled and self.nulls):
            return self.mean, math.sqrt(self.variance)
        null_rate = self.nulls / (self.count + self.nulls)
        delta = self.median - self.mean
        return self.mean + null_rate * delta, math.sqrt(
            (1 - null_rate) * (self.variance + null_rate * delta**2)
        )


@dataclass(frozen=True)
class CategoricalSummary:
    """A categorical column's null count, mode (lowest by code point on ties) and, if requested, distinct values."""

    nulls: int = 0
    mode: str | None = None
    values: Sequence[str] = ()


Summaries = dict[str, NumericSummary | CategoricalSummary]


class _Interval(NamedTuple):
    """A column range ``[low, high]`` with ``size`` values, ``below`` values preceding it, and its target ``ranks``."""

    slot: int
    low: float
    high: float
    below: int
    size: int
    ranks: list[int]


def as_number(name: str) -> str:
    """Return SQL that casts the column to double and converts NaN to null."""
    return f"nanvl(double({name}), NULL)"


def describe(
    df: DataFrame,
    *,
    numbers: Sequence[str] = (),
    categories: Sequence[str] = (),
    with_quartiles: Collection[str] = (),
    with_values: Collection[str] = (),
) -> Summaries:
    """Compute summary statistics for the given columns.

    Numeric columns get an exact median, plus quartiles if listed in ``with_quartiles``. Categorical columns get their
    mode, plus their sorted distinct values if listed in ``with_values``, for models that need one input per category.
    """
    numeric_summaries, categorical_summaries = run_concurrently(
        df.sparkSession,
        lambda: _describe_numeric(df, numbers, with_quartiles) if numbers else {},
        lambda: (
            _describe_categorical(df, categories, with_values) if categories else {}
        ),
    )
    return numeric_summaries | categorical_summaries


def compute_deciles(df: DataFrame, columns: Sequence[str]) -> dict[str, list[float]]:
    """Return each column's values at ranks ceil(k * n / 10) for k from 1 to 9; empty if its non-null count n is 0."""
    stats = df.selectExpr(
        *[f"struct(count({x}), min({x}), max({x}))" for x in map(as_number, columns)]
    ).first()
    ranks = [
        [(k * size - 1) // 10 for k in range(1, 10) if size] for size, _, _ in stats
    ]
    intervals = [
        _Interval(slot, low, high, 0, size, ranks[slot])
        for slot, (size, low, high) in enumerate(stats)
    ]
    rank_values = _find_values_at_ranks(df, columns, intervals)
    return {
        name: [rank_values[slot][rank] for rank in ranks[slot]]
        for slot, name in enumerate(columns)
    }


def _unpivot(df: DataFrame, values: Mapping[int, str]) -> DataFrame:
    """Unpivot the SQL expressions to long format, with each key as ``slot`` and each result as ``value``."""
    exploded_df = df.selectExpr(
        f"posexplode(array({', '.join(values.values())})) AS (place, value)"
    )
    return exploded_df.selectExpr(
        f"array({', '.join(map(str, values))})[place] AS slot", "value"
    )


def _describe_numeric(
    df: DataFrame, columns: Sequence[str], with_quartiles: Collection[str]
) -> Summaries:
    aggregations = alias_columns(
        size="count(value)",
        nulls="count_if(value IS NULL)",
        mean="avg(value)",
        variance="var_pop(value)",
        low="min(value)",
        high="max(value)",
    )
    # Unpivot first: a few grouped aggregates compile to a tight loop, whereas hundreds in a wide aggregation do not.
    unpivoted_df = _unpivot(df, dict(enumerate(map(as_number, columns))))
    column_stats = sorted(unpivoted_df.groupBy("slot").agg(*aggregations).collect())

    intervals = []
    for row in column_stats:
        if not row.size:
            continue
        if not math.isfinite(row.high - row.low):
            raise TrainingDataError(f"{columns[row.slot]} holds infinite values.")
        quantiles = (0.25, 0.5, 0.75) if columns[row.slot] in with_quartiles else (0.5,)
        ranks = _get_quantile_ranks(row.size, row.nulls, quantiles)
        intervals.append(
            _Interval(row.slot, row.low, row.high, below=0, size=row.size, ranks=ranks)
        )
    rank_values = _find_values_at_ranks(df, columns, intervals)

    summaries = {name: NumericSummary(0, 0, 0.0, 0.0, {}) for name in columns}
    for row in column_stats:
        # Force a constant column's variance to exactly zero so that a rounding error is never used as a divisor.
        mean, variance = (
            (row.low or 0.0, 0.0) if row.low == row.high else (row.mean, row.variance)
        )
        summaries[columns[row.slot]] = NumericSummary(
            row.size, row.nulls, mean, variance, rank_values.get(row.slot, {})
        )
    return summaries


def _get_quantile_ranks(
    count: int, nulls: int, quantiles: Sequence[float]
) -> list[int]:
    """Return the ranks that ``NumericSummary.quantile`` may look up, with or without null imputation."""
    ranks = {
        round_fn(quantile * (count + imputed_count - 1)) - offset
        for quantile in quantiles
        for imputed_count, offset in ((0, 0), (nulls, 0), (nulls, nulls))
        for round_fn in (math.floor, math.ceil)
        if quantile != 0.5 or imputed_count == 0
    }
    return sorted(rank for rank in ranks if 0 <= rank < count)


def _find_values_at_ranks(
    df: DataFrame, columns: Sequence[str], intervals: list[_Interval]
) -> dict[int, dict[int, float]]:
    """Return the value at each target rank, keyed by slot. An interval is resolved once all its values are equal."""
    rank_values: dict[int, dict[int, float]] = {}
    while True:
        for resolved in (
            interval for interval in intervals if interval.low == interval.high
        ):
            rank_values.setdefault(resolved.slot, {}).update(
                dict.fromkeys(resolved.ranks, resolved.low)
            )
        unresolved = [
            interval for interval in intervals if interval.low != interval.high
        ]
        if not unresolved:
            return rank_values
        intervals = _refine_intervals(df, columns, unresolved)


def _refine_intervals(
    df: DataFrame, columns: Sequence[str], intervals: list[_Interval]
) -> list[_Interval]:
    """Split each interval into buckets in a single scan and return the buckets that contain a target rank.

    There are never more intervals than target ranks, which bounds the data that is broadcast and collected.
    """
    unpivoted_df = _unpivot(
        df, {interval.slot: as_number(columns[interval.slot]) for interval in intervals}
    )
    ddl = "slot int, low double, high double, start bigint, size bigint, ranks array<bigint>"
    intervals_df = F.broadcast(create_small_dataframe(df.sparkSession, intervals, ddl))
    bucket = f"IF(size <= {LISTABLE_VALUES}, value, floor((value - low) / (high - low) * {HISTOGRAM_BUCKETS}))"
    bucket_window = Window.partitionBy("slot", "start").orderBy("low")
    refined_df = (
        unpivoted_df.join(intervals_df, "slot")
        .filter("value BETWEEN low AND high")
        .groupBy("slot", "start", *alias_columns(bucket=bucket))
        .agg(*alias_columns(low="min(value)", high="max(value)", size="count(*)"))
        .withColumn("below", F.expr("start - size") + F.sum("size").over(bucket_window))
        .join(intervals_df.select("slot", "start", "ranks"), ["slot", "start"])
        .withColumn(
            "ranks",
            F.expr("filter(ranks, rank -> rank >= below AND rank < below + size)"),
        )
        .filter("cardinality(ranks) > 0")
    )
    return [
        _Interval(*row) for row in refined_df.selectExpr(*_Interval._fields).collect()
    ]


def _describe_categorical(
    df: DataFrame, columns: Sequence[str], with_values: Collection[str]
) -> Summaries:
    should_collect = (
        f"array({', '.join(str(name in with_values) for name in columns)})[slot]"
    )
    column_stats = (
        _unpivot(df, {slot: f"string({name})" for slot, name in enumerate(columns)})
        .groupBy("slot", "value")
        .count()
        .groupBy("slot")
        .agg(
            *alias_columns(
                nulls="sum(IF(value IS NULL, count, 0))",
                mode="min_by(value, struct(-count, value)) FILTER (WHERE value IS NOT NULL)",
                values=f"sort_array(collect_list(IF({should_collect}, value, NULL)))",
            )
        )
        .collect()
    )
    summaries = {
        columns[slot]: CategoricalSummary(*summary) for slot, *summary in column_stats
    }
    return dict.fromkeys(columns, CategoricalSummary()) | summaries
