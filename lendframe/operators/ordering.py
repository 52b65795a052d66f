"""Exact running totals and row numbers over groups that are too large for one task.

A regular window sorts each group in a single task. These operators range-partition the rows by sort key, compute
running totals within each range, and offset them by the totals of the preceding ranges. Range assignment is
deterministic, so task retries give the same result. The boundaries affect only load balance, not correctness.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lendframe.functions.columns import nested_literal, alias_columns
from lendframe.session import get_shuffle_partitions

MAX_RANGE_BITS = 15
_SAMPLES_PER_RANGE = 20
_SAMPLE_SEED = 7


def range_bits(df: DataFrame) -> int:
    """Return the number of bits needed for about four ranges per shuffle partition, capped at ``MAX_RANGE_BITS``."""
    return min(
        (4 * get_shuffle_partitions(df.sparkSession) - 1).bit_length(), MAX_RANGE_BITS
    )


def key_ranges(df: DataFrame, *columns: str) -> Column:
    """Return a range ID expression that is non-decreasing in ``columns`` and splits the rows roughly evenly.

    Boundaries are estimated from a small sample. The expression works on any DataFrame with these columns, so it can
    be computed from a cheap table scan and reused on an expensive DataFrame derived from that table.
    """
    keys = df.select(*columns).dropna("all")
    num_bits = range_bits(df)
    key = F.struct(*columns)
    sample_fraction = min(1.0, _SAMPLES_PER_RANGE * 2**num_bits / max(keys.count(), 1))
    sorted_keys = F.sort_array(F.collect_list(key))
    quantiles = F.filter(
        sorted_keys, lambda _, index: (index + 1) % _SAMPLES_PER_RANGE == 0
    )
    boundaries_json = (
        keys.sample(sample_fraction, seed=_SAMPLE_SEED)
        .select(F.to_json(quantiles))
        .first()[0]
    )
    boundaries = F.from_json(F.lit(boundaries_json), ArrayType(keys.schema))
    if len(columns) == 1:
        # Scalars compare several times faster than structs. Boundaries are never null, and null keys sort first.
        key, boundaries = F.col(columns[0]), boundaries[columns[0]]
    steps = nested_literal([2**bit for bit in range(num_bits, -1, -1)], "array<int>")

    def binary_search(value: Column) -> Column:
        """Return the index of the last boundary at or below ``value``, or -1 if there is none."""
        return F.aggregate(
            steps,
            F.lit(-1),
            lambda index, step: F.when(
                F.get(boundaries, index + step) <= value, index + step
            ).otherwise(index),
        )

    # Pass the key through a lambda so that it is evaluated once per row instead of once per step.
    return F.transform(F.array(key), binary_search)[0]


def hash_ranges(df: DataFrame, hash_column: str) -> Column:
    """Return range IDs for ordering by a 64-bit hash. Hashes are uniformly distributed, so no sampling is needed."""
    return F.shiftright(hash_column, 64 - range_bits(df))


def with_running_totals(
    df: DataFrame,
    sums: Mapping[str, str],
    *,
    by: Sequence[str],
    order: Sequence[Column | str],
    ranges: Column,
) -> DataFrame:
    """For each ``name: SQL expression`` in ``sums``, add a running total ``name`` and a group total ``name_total``.

    The ``by`` columns must be non-null, ``order`` must be unique within each group, and ``ranges`` must be
    non-decreasing in that order.
    """
    bucketed = df.withColumn("order_range", F.coalesce(ranges, F.lit(0)))
    partition_keys = [*by, "order_range"]

    range_window = Window.partitionBy(*by).orderBy("order_range")
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        bucketed.groupBy(*partition_keys)
        .agg(*alias_columns(**{name: f"sum({expr})" for name, expr in sums.items()}))
        .select(
            *partition_keys,
            *[
                F.sum(name).over(preceding_window).alias(f"{name}_before")
                for name in sums
            ],
            *[F.sum(name).over(group_window).alias(f"{name}_total") for name in sums],
        )
    )

    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed.withColumns(
            {
                name: F.expr(f"sum({expr})").over(running_window)
                for name, expr in sums.items()
            }
        )
        .join(offsets, partition_keys)
        .withColumns(
            {name: F.expr(f"{name} + coalesce({name}_before, 0)") for name in sums}
        )
        .drop("order_range", *[f"{name}_before" for name in sums])
    )


def with_row_numbers(
    df: DataFrame,
    name: str,
    *,
    order: Sequence[str],
    by: Sequence[str] = (),
    ranges: Column | None = None,
) -> DataFrame:
    """Add ``name``, the 1-based row number per group in ascending ``order``, and ``name_total``, the group size."""
    ranges = key_ranges(df, *order) if ranges is None else ranges
    return with_running_totals(df, {name: "1"}, by=by, order=order, ranges=ranges)
