"""Deterministic, exactly stratified train/test splits and folds based only on loan IDs and labels."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendframe.operators.ordering import hash_ranges, range_bits, with_row_numbers

SEED = 42
TEST_FRACTION = 0.2
NUM_FOLDS = 5

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"


def with_split(
    loans: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split``: 'test' for the fraction of each class with the lowest hashes, otherwise 'train'; null if unlabelled.

    To avoid a global sort, row counts per hash prefix locate the bucket containing each class's last test loan.
    Only those buckets are ranked, and each loan is then compared with the cutoff for its class.
    """
    hash_sql = f"md5(concat('{seed}|', loan_id))"
    hashed = loans.filter("is_default IS NOT NULL").selectExpr(
        "is_default",
        "loan_id",
        f"{hash_sql} AS draw",
        f"left({hash_sql}, {math.ceil(range_bits(loans) / 4)}) AS prefix",
    )
    class_window = Window.partitionBy("is_default")
    test_count = F.round(F.sum("count").over(class_window) * test_fraction)
    bucket_offset = F.sum("count").over(class_window.orderBy("prefix")) - F.col("count")
    cutoff_buckets = (
        hashed.groupBy("is_default", "prefix")
        .count()
        .withColumn("wanted", test_count - bucket_offset)
        .filter("wanted BETWEEN 1 AND count")
    )
    cutoff_rows = (
        hashed.join(F.broadcast(cutoff_buckets), ["is_default", "prefix"])
        .withColumn(
            "place", F.row_number().over(class_window.orderBy("draw", "loan_id"))
        )
        .filter("place = wanted")
        .collect()  # At most one row per class.
    )
    when_clauses = "".join(
        f"WHEN is_default = {cutoff.is_default} AND ({hash_sql}, loan_id) <= ('{cutoff.draw}', {cutoff.loan_id}L) THEN 'test' "
        for cutoff in cutoff_rows
    )
    return loans.withColumn(
        "split",
        F.expr(f"CASE {when_clauses} WHEN is_default IS NOT NULL THEN 'train' END"),
    )


def with_folds(
    train_df: DataFrame, num_folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign ``fold`` round-robin within each class in seeded hash order, so per-class fold sizes differ by at most one."""
    hashed = train_df.withColumn("draw", F.expr(f"xxhash64({seed}, loan_id)"))
    ranked = with_row_numbers(
        hashed,
        "turn",
        by=["is_default"],
        order=["draw", "loan_id"],
        ranges=hash_ranges(hashed, "draw"),
    )
    return ranked.withColumn("fold", F.expr(f"int((turn - 1) % {num_folds})")).drop(
        "draw", "turn", "turn_total"
    )


def with_class_weights(train_df: DataFrame) -> DataFrame:
    """Add a balanced ``class_weight``: each class has the same total weight and the weights sum to the row count."""
    class_weights = (
        train_df.groupBy("is_default")
        .count()
        .selectExpr(
            "is_default",
            "sum(count) OVER () / (count(*) OVER () * count) AS class_weight",
        )
    )
    return train_df.join(F.broadcast(class_weights), "is_default")
