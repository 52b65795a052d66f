"""Tests for correctness and partition balance of salted joins and range-partitioned running totals and row numbers."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from lendframe.frames import materialize, create_small_dataframe
from lendframe.operators.joins import lookup_join
from lendframe.operators.ordering import (
    key_ranges,
    with_row_numbers,
    with_running_totals,
)
from lendframe.session import session_settings
from tests.support import get_physical_plan, collect_records


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed fact table (a third of rows on key 1, some null keys) and a lookup table missing some keys."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 50 != 1 THEN id % 997 END AS key"
    facts_df = materialize(spark.range(6000).selectExpr("id", key_expr), "facts")
    return facts_df, materialize(
        spark.range(900).selectExpr("id AS key", "-id AS value"), "lookup"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, without_broadcast, how):
    facts_df, lookup_df = skewed
    salted_df = lookup_join(facts_df, lookup_df, "key", how, row_id="id")
    assert "Broadcast" not in get_physical_plan(salted_df)
    assert collect_records(salted_df, "id") == collect_records(
        facts_df.join(lookup_df, "key", how), "id"
    )


def test_salted_join_distributes_hot_key_across_partitions(
    spark, skewed, without_broadcast
):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_counts = (
            lookup_join(*skewed, "key", row_id="id")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert max(row["count"] for row in partition_counts) < 6000 / 4


def test_uniformly_distributed_keys_are_not_salted(skewed, without_broadcast):
    facts_df, lookup_df = skewed
    assert "salt" in get_physical_plan(
        lookup_join(facts_df, lookup_df, "key", row_id="id")
    )
    assert "salt" not in get_physical_plan(
        lookup_join(facts_df.filter("key > 1"), lookup_df, "key", row_id="id")
    )
    assert lookup_join(
        facts_df.filter("id < 0"), lookup_df, "key", row_id="id"
    ).isEmpty()


def test_int_and_bigint_join_keys_match(skewed, without_broadcast):
    facts_df = skewed[0]
    lookup_df = skewed[1].selectExpr("int(key) AS key")
    assert (
        lookup_join(facts_df, lookup_df, "key", row_id="id").count()
        == facts_df.join(lookup_df, "key").count()
    )


def test_small_lookup_is_broadcast(skewed):
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(*skewed, "key", row_id="id")
    )


def test_running_totals_match_sequential_sums(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice("aab"), 0.5 + rng.random() * 1e-7, rng.randint(-5, 9))
        for _ in range(3000)
    ]
    df = create_small_dataframe(spark, rows, "grp string, score double, amount int")
    totals_df = with_running_totals(
        df,
        {"so_far": "amount"},
        by=["grp"],
        order=[F.desc("score")],
        ranges=-key_ranges(df, "score"),
    )
    for _, group in itertools.groupby(
        reversed(collect_records(totals_df, "grp", "score")), key=lambda row: row["grp"]
    ):
        group = list(group)
        expected = list(itertools.accumulate(row["amount"] for row in group))
        assert [row["so_far"] for row in group] == expected
        assert {row["so_far_total"] for row in group} == {expected[-1]}


def test_key_ranges_split_hot_key(skewed):
    facts_df, _ = skewed
    sizes = [
        row["count"]
        for row in facts_df.groupBy(key_ranges(facts_df, "key", "id")).count().collect()
    ]
    assert len(sizes) > 20
    assert max(sizes) < 6000 / 10


def test_key_ranges_follow_spark_sort_order_for_null_nan_and_infinity(spark):
    value_expr = "CASE id % 7 WHEN 0 THEN NULL WHEN 1 THEN double('NaN') WHEN 2 THEN double('-Infinity') ELSE sin(id) END"
    df = spark.range(3000).selectExpr(f"{value_expr} AS value")
    ranges = [
        row[1]
        for row in df.select("value", key_ranges(df, "value"))
        .orderBy("value")
        .collect()
    ]
    assert ranges == sorted(ranges)
    assert len(set(ranges)) > 15


def test_row_numbers_have_no_gaps_and_put_nulls_first(skewed):
    rows = collect_records(
        with_row_numbers(skewed[0], "place", order=["key", "id"]), "place"
    )
    assert [row["place"] for row in rows] == list(range(1, 6001))
    sort_keys = [(-1 if row["key"] is None else row["key"], row["id"]) for row in rows]
    assert sort_keys == sorted(sort_keys)


def test_row_numbers_handle_empty_input(skewed):
    assert (
        with_row_numbers(skewed[0].filter("id < 0"), "place", order=["id"]).count() == 0
    )
