"""Tests for repayment features: postings are shuffled once, and skew handling for hot loans preserves results."""

import re

import pytest

from lendframe.operators import repayments
from lendframe.plans import features
from lendframe.sources.schemas import REPAYMENTS
from tests.support import collect_by_key, make_df, get_physical_plan


def make_posting(repayment_id, loan_id, installment, days_past_due, **overrides):
    keys = {
        "repayment_id": repayment_id,
        "loan_id": loan_id,
        "customer_id": 1,
        "installment_number": installment,
    }
    lateness = {
        "days_past_due": days_past_due,
        "is_late": None if days_past_due is None else days_past_due > 0,
    }
    return keys | lateness | {"payment_date": "2025-01-01"} | overrides


def collect_behaviour_features(spark, rows, *columns):
    loans_df = spark.range(1, 6).selectExpr("id AS loan_id", "1L AS customer_id")
    rows_by_loan = collect_by_key(
        repayments.with_repayment_behaviour(loans_df, make_df(spark, REPAYMENTS, rows)),
        "loan_id",
    )
    return {
        loan_id: [row[name] for name in columns]
        for loan_id, row in rows_by_loan.items()
    }


def test_unaggregated_postings_are_shuffled_once(spark, data_dir, without_broadcast):
    plan = get_physical_plan(features.build_full_features(spark, data_dir))
    shuffles = re.findall(
        r"\(\d+\) Exchange\nInput .*repayment_id.*\nArguments: (.*)", plan
    )
    assert len(shuffles) == 1
    assert re.match(r"hashpartitioning\(loan_id#\w+, \d+\)", shuffles[0])


@pytest.mark.parametrize(
    "other_loans", [0, 200, 2000], ids=["all_hot", "some_hot", "none_hot"]
)
def test_handles_null_duplicate_and_unpaid_postings(
    spark, without_broadcast, other_loans
):
    rows = [
        # A matching ID alone does not make rows duplicates, and the ID may be null.
        make_posting(1, 1, 1, 30),
        make_posting(1, 1, 1, 30, due_date="2025-01-01"),
        make_posting(None, 1, 2, 6),
        make_posting(None, 1, 3, 0),
        make_posting(2, 1, 4, 90, payment_date=None),
        make_posting(3, 1, 5, 70, customer_id=None),
        make_posting(4, None, 1, 50),
        make_posting(5, 2, 1, 10, payment_date=None),
        make_posting(6, 3, None, None),
        # Another customer made all the recent payments on this loan.
        make_posting(7, 4, 1, 20),
        *(
            make_posting(10 + number, 4, number, 0, customer_id=2)
            for number in range(2, 14)
        ),
    ]
    other_rows = [make_posting(key, key, 1, 0) for key in range(100, 100 + other_loans)]
    columns = (
        "total_installments_due",
        "max_dpd",
        "avg_dpd_last_3",
        "late_count_last_6",
    )
    assert collect_behaviour_features(
        spark, rows * 2 + other_rows, *columns, "max_consecutive_late_payments"
    ) == {
        1: [5, 90, 12.0, 3, 2],
        2: [1, 10, None, None, None],
        3: [1, None, None, 0, None],
        4: [1, 20, None, 0, 1],
        5: [None] * 5,
    }


def test_loans_without_postings_are_preserved(spark):
    assert collect_behaviour_features(spark, [], "total_installments_due") == {
        loan_id: [None] for loan_id in range(1, 6)
    }


def test_skewed_loans_are_not_aggregated_in_a_single_task(spark, monkeypatch):
    original_gather_loans = repayments._gather_loans
    seen_loan_ids = set()

    def spy_gather_loans(postings_df):
        seen_loan_ids.update(row.loan_id for row in postings_df.collect())
        return original_gather_loans(postings_df)

    monkeypatch.setattr(repayments, "_gather_loans", spy_gather_loans)
    hot_loan_rows = [make_posting(-key, 1, 1, 0) for key in range(300)]
    duplicate_rows = [make_posting(2, 2, 1, 0)] * 300
    other_rows = [make_posting(key, key, 1, 0) for key in range(3, 900)]
    counts = collect_behaviour_features(
        spark, hot_loan_rows + duplicate_rows + other_rows, "total_installments_due"
    )
    assert counts == {1: [300], 2: [1], 3: [1], 4: [1], 5: [1]}
    assert seen_loan_ids == set(range(3, 900))
