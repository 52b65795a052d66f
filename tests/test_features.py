"""Tests for repayment features, point-in-time features and SQL views."""

import random
from decimal import Decimal

from lendframe.operators import repayments
from lendframe.operators.point_in_time import compute_borrower_state_at_application
from lendframe.plans import features, features_sql
from lendframe.sources.schemas import LOANS, REPAYMENTS, CREDIT_PULLS
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    append_rows,
    make_df,
    collect_records,
)


def make_postings(*rows):
    defaults = {
        "loan_id": 1,
        "customer_id": 1,
        "due_date": "2025-01-31",
        "payment_date": "2025-02-10",
    }
    return [
        defaults | {"repayment_id": repayment_id, **row}
        for repayment_id, row in enumerate(rows)
    ]


def test_streaks_span_blocks_and_handle_int32_bounds(spark):
    late_installments = [
        -(2**31),
        -2,
        -1,
        0,
        1,
        65534,
        65535,
        65536,
        65537,
        70000,
        2**31 - 2,
        2**31 - 1,
    ]
    df = make_df(
        spark,
        REPAYMENTS,
        make_postings(
            *(
                {"installment_number": number, "is_late": True}
                for number in late_installments
            )
        ),
    )
    streaks = collect_records(repayments.find_late_streaks(df), "first_installment")
    assert [
        (streak["first_installment"], streak["streak_length"], streak["is_longest"])
        for streak in streaks
    ] == [
        (-(2**31), 1, False),
        (-2, 4, True),
        (65534, 4, False),
        (70000, 1, False),
        (2**31 - 2, 2, False),
    ]


def test_streaks_do_not_depend_on_the_block_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(repayments, "_BLOCK_BITS", 3)
    rng = random.Random(8)
    rows = [
        {
            "loan_id": loan_id,
            "installment_number": number,
            "is_late": rng.random() < loan_id / 21,
            "days_past_due": number % 7,
        }
        for loan_id in range(1, 21)
        for number in range(1, 90)
    ]
    input_dir = append_rows(tmp_path, REPAYMENTS, make_postings(*rows))
    assert_matches_sql(
        features.late_payment_streaks(spark, input_dir),
        features_sql.LATE_PAYMENT_STREAKS,
        input_dir,
    )


def test_unpaid_installment_extends_streak_but_is_excluded_from_recent_windows(spark):
    rows = make_postings(
        {"installment_number": 1, "days_past_due": 0, "customer_id": 2},
        *(
            {"installment_number": number, "days_past_due": 0}
            for number in range(2, 13)
        ),
        {"installment_number": 13, "days_past_due": 10, "is_late": True},
        {
            "installment_number": 14,
            "days_past_due": 99,
            "is_late": True,
            "payment_date": None,
        },
    )
    actual = collect_by_key(
        repayments.compute_recent_repayment_features(
            make_df(spark, REPAYMENTS, rows * 2)
        ),
        "customer_id",
    )
    assert list(actual[1].values()) == [1, 1, 3.33, 1, 1.67, 1, 0.83, 1, 3.33, 2]
    assert list(actual[2].values()) == [1, 2, None, 0, None, 0, None, 0, None, 2]


def test_averages_round_half_away_from_zero(spark):
    zero_payments = [
        {
            "installment_number": 1,
            "amount_due": 100,
            "amount_paid": 0,
            "days_past_due": 0,
        }
    ] * 7
    rows = make_postings(
        *zero_payments,
        {
            "installment_number": 2,
            "amount_due": 100,
            "amount_paid": "-0.04",
            "days_past_due": -1,
        },
    )
    (actual,) = collect_records(
        repayments.compute_repayment_features(make_df(spark, REPAYMENTS, rows))
    )
    assert (actual["avg_dpd"], actual["avg_payment_amount"]) == (
        -0.13,
        Decimal("-0.01"),
    )
    assert actual["avg_payment_to_due_ratio"] == -0.0001


def test_state_at_application_on_a_leap_day(spark):
    days = ["2023-02-27", "2023-02-28", "2024-02-29", "2024-02-29", "2024-03-01"]
    loans = [
        {
            "loan_id": index,
            "customer_id": 1,
            "application_date": day,
            "loan_amount": 5,
            "loan_type": day,
        }
        for index, day in enumerate(days)
    ]
    credit_pulls = [
        {"credit_id": 9 - index, "customer_id": 1, "bureau_pull_date": day}
        for index, day in enumerate(days)
    ]
    late_postings = make_postings(
        *(
            {"installment_number": 1, "is_late": True, "payment_date": day}
            for day in days
        )
    )
    states_df = compute_borrower_state_at_application(
        make_df(spark, LOANS, loans),
        make_df(spark, CREDIT_PULLS, credit_pulls),
        make_df(spark, REPAYMENTS, late_postings),
    )
    actual = collect_by_key(states_df, "loan_id")
    assert list(actual[0].values()) == [0, 9, None, 0, 0, 0, 0, 0]
    assert (
        list(actual[2].values())[1:]
        == list(actual[3].values())[1:]
        == [7, None, 2, 10, 2, 1, 2]
    )


def test_views_can_be_queried_with_sql(spark, data_dir):
    assert len(features.register_views(spark, data_dir)) == 14
    missing_loans_sql = "SELECT loan_id FROM loan_customer_context EXCEPT ALL SELECT loan_id FROM application_features"
    assert spark.sql(missing_loans_sql).isEmpty()
    assert len(spark.table("full_features").columns) == 70
