"""Tests that foreign keys are validated during a load without shuffling full rows."""

import pytest

from lendframe.operators import integrity
from lendframe.sources.schemas import CUSTOMERS, LOANS, REPAYMENTS
from tests.support import make_df, get_physical_plan, collect_records

FOREIGN_KEY_PAIRS = [(1, 1), (1, 1), (9, 1), (1, 9), (None, 9), (1, None)]


def screened(spark):
    rows = [
        {
            "repayment_id": repayment_id,
            "loan_id": loan_id,
            "customer_id": customer_id,
            "amount_due": 1,
        }
        for repayment_id, (loan_id, customer_id) in enumerate(FOREIGN_KEY_PAIRS)
    ]
    raw_df = make_df(spark, REPAYMENTS, rows * 2).selectExpr(
        "*", "string(NULL) AS unreadable"
    )
    parents = {
        parent: spark.range(3).selectExpr(f"IF(id > 0, 1L, NULL) {parent.key}")
        for parent in (LOANS, CUSTOMERS)
    }
    return integrity.validate_for_load(
        integrity.deduplicate_with_counts(raw_df), REPAYMENTS, parents
    )


def test_foreign_key_check_adds_no_shuffle_when_parents_are_too_large_to_broadcast(
    spark, without_broadcast
):
    plan = get_physical_plan(screened(spark))
    assert "SortMergeJoin" not in plan
    assert plan.count("hashpartitioning") == 1


@pytest.mark.parametrize("most_keys", [0, 10])
def test_foreign_key_check_handles_orphaned_null_and_duplicate_keys(
    spark, monkeypatch, most_keys
):
    monkeypatch.setattr(integrity, "MAX_BROADCAST_KEYS", most_keys)
    missing_parents = [
        [],
        [],
        [LOANS.name],
        [CUSTOMERS.name],
        [LOANS.name, CUSTOMERS.name],
        [CUSTOMERS.name],
    ]
    rows = collect_records(screened(spark), "repayment_id")
    assert [(row["copies"], row["missing_parents"]) for row in rows] == [
        (2, names) for names in missing_parents
    ]
