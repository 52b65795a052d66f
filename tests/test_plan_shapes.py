"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from lendframe.operators import joins
from lendframe.plans import evaluation, features, portfolio, quality, scoring
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    "job",
    [
        features.build_full_features,
        features.borrower_state_at_application,
        features.late_payment_streaks,
        evaluation.roc_curve,
        evaluation.monthly_model_performance,
        evaluation.segment_thresholds,
        portfolio.worsening_loans_watchlist,
        quality.orphan_rows,
        quality.percentile_positions,
    ],
    ids=lambda job: job.__name__,
)
def test_no_cartesian_product_single_partition_or_forced_broadcast(
    spark, data_dir, without_broadcast, job
):
    assert not re.findall(
        "CartesianProduct|SinglePartition|Broadcast",
        get_physical_plan(job(spark, data_dir)),
    )


def test_training_features_read_neither_status_nor_repayments(spark, data_dir):
    read_schemas = " ".join(
        re.findall(
            "ReadSchema: .*",
            get_physical_plan(features.application_features(spark, data_dir)),
        )
    )
    assert read_schemas.count("is_default") == 1
    assert not re.findall(r"\bstatus|loan_purpose|repayment_id", read_schemas)


def test_rank_limits_apply_before_the_shuffle(spark, data_dir):
    plan = get_physical_plan(portfolio.worsening_loans_watchlist(spark, data_dir))
    assert "row_number(), 6, Partial" in plan
    assert "row_number(), 100, Partial" in plan
    assert "EqualTo(status,Active)" in plan


def test_tree_explanations_push_down_filters_and_use_one_shuffle_and_one_udf_pass(
    spark, data_dir
):
    plan = get_physical_plan(scoring.tree_explanations(spark, data_dir))
    assert re.search(r"PushedFilters: \[\w", plan)
    assert (
        len(re.findall(r"\(\d+\) Exchange", plan))
        == len(re.findall(r"\(\d+\) ArrowEvalPython", plan))
        == 1
    )


def test_running_total_passes_reuse_exchange(spark, data_dir):
    roc_df = evaluation.roc_curve(spark, data_dir)
    roc_df.collect()
    final_plan = get_physical_plan(roc_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 2
    assert "ReusedExchange" in final_plan


@pytest.mark.parametrize(
    "job", [features.build_full_features, features.recent_repayment_features]
)
def test_postings_are_scanned_only_twice(spark, data_dir, without_broadcast, job):
    result_df = job(spark, data_dir)
    result_df.collect()
    plan = get_physical_plan(result_df)
    executed_scan_ids = set(
        re.findall(r"Scan parquet +\((\d+)\)", plan.partition("== Initial Plan ==")[0])
    )
    posting_scan_ids = set(
        re.findall(
            r"\((\d+)\) Scan parquet.*\n.*\n.*\nLocation: .*repayment_history", plan
        )
    )
    assert len(executed_scan_ids & posting_scan_ids) == 2


def test_register_views_detects_hot_keys_once_per_table(
    spark, data_dir, without_broadcast
):
    joins._scan_for_pieces.cache_clear()
    features.register_views(spark, data_dir)
    assert joins._scan_for_pieces.cache_info().misses == 2
