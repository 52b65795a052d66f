"""Test jobs on small edge-case datasets against manually calculated expected values."""

import math
from datetime import date
from decimal import Decimal

import pytest

from lendframe.plans import evaluation, monitoring, portfolio, quality, scoring
from lendframe.sources.schemas import (
    CUSTOMERS,
    FORMS,
    LOANS,
    MODEL_FEATURES,
    MODEL_VERSIONS,
    REPAYMENTS,
    CREDIT_PULLS,
    SCORES,
)
from tests.odd_tables import FORM
from tests.support import collect_by_key, append_rows


@pytest.fixture
def given(tmp_path):
    """Return a helper that appends rows to a source table, with sequential keys from 1 and shared default values."""

    def seed_table(table, columns, *rows, **defaults):
        records = [
            {table.key: key, **defaults, **dict(zip(columns.split(), row))}
            for key, row in enumerate(rows, 1)
        ]
        return append_rows(tmp_path, table, records)

    return seed_table


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=lambda row: row[:2])


def test_logistic_scorecard(spark, given):
    given(
        CUSTOMERS,
        "employment_type",
        ["Salaried"],
        ["Unemployed"],
        age=35,
        annual_income="442413.39",
    )
    given(
        CREDIT_PULLS,
        "customer_id credit_score",
        (1, 600),
        (2, 450),
        overdue_30_count=0,
        overdue_90_count=0,
    )
    input_dir = given(LOANS, "customer_id", [1], [2], dti_ratio="0.3")
    # Income is e^13, so the log-odds are -1 and 1, the mean probability is 0.5, and calibration scales odds by 17/83.
    assert collect_sorted_rows(portfolio.logistic_scorecard(spark, input_dir)) == [
        pytest.approx((1, 0.268941, 0.070069, "A"), abs=1e-6),
        pytest.approx((2, 0.731059, 0.357639, "D"), abs=1e-6),
    ]


def test_linear_scorecard(spark, given):
    given(
        CUSTOMERS,
        "employment_type years_employed",
        ("Salaried", "0.9"),
        ("Unemployed", 0),
    )
    given(CREDIT_PULLS, "customer_id credit_score", (1, 900), (2, -1))
    input_dir = given(
        LOANS,
        "customer_id dti_ratio loan_type risk_grade",
        (1, -1, None, "B"),
        (2, 2, "Personal", None),
    )
    assert collect_sorted_rows(portfolio.linear_scorecard(spark, input_dir)) == [
        (1, 0.10, "B", True),
        (2, 0.85, "F", None),
    ]


def test_payment_status_audit(spark, given):
    input_dir = given(
        REPAYMENTS,
        "payment_date amount_paid days_past_due is_late is_partial",
        ("2024-02-20", 95, 0, False, False),
        ("2024-03-01", "94.99", 1, True, False),
        ("2024-02-28", None, 0, None, True),
        (None, 0, 99, False, False),
        loan_id=7,
        due_date="2024-02-28",
        amount_due=100,
    )
    assert collect_sorted_rows(quality.payment_status_audit(spark, input_dir)) == [
        (2, 7, 2, True, True, ["days_past_due", "is_partial"]),
        (3, 7, 0, False, None, ["is_late"]),
    ]


def test_loan_terms_audit(spark, given):
    given(CUSTOMERS, "annual_income", [120_000])
    terms = {
        "customer_id": 1,
        "loan_amount": 100_000,
        "loan_term_months": 12,
        "collateral_value": 400_000,
    }
    columns = "interest_rate emi_amount dti_ratio is_secured ltv_ratio"
    input_dir = given(
        LOANS,
        columns,
        (12, "8884.88", "0.8885", True, "0.25"),
        (0, 12_000, 1, False, None),
        **terms,
    )
    assert collect_sorted_rows(quality.loan_terms_audit(spark, input_dir)) == [
        (2, "emi_amount", 12_000, pytest.approx(8333.3333)),
        (2, "ltv_ratio", None, 0),
    ]


def test_installment_schedule_clamps_due_dates_to_month_end(spark, given):
    given(REPAYMENTS, "installment_number", [2], [2], loan_id=1)
    terms = {"application_date": "2024-01-31", "loan_term_months": 3, "emi_amount": 10}
    input_dir = given(LOANS, "status", ["Closed"], ["Approved"], **terms)
    assert collect_sorted_rows(portfolio.installment_schedule(spark, input_dir)) == [
        (1, 1, date(2024, 2, 29), 10, 20, False),
        (1, 2, date(2024, 3, 31), 10, 10, True),
        (1, 3, date(2024, 4, 30), 10, 0, False),
    ]


def test_prices_round_half_up(spark, given):
    terms = FORM | {"loan_amount": 100_000.0, "loan_term_months": 12}
    input_dir = given(
        FORMS, "loan_type credit_score", ("Auto", 701), ("Personal", 500), **terms
    )
    assert collect_sorted_rows(scoring.risk_based_pricing(spark, input_dir)) == [
        (1, 10, Decimal("10.00"), 8791.59, False, True),
        (2, 17, Decimal("18.00"), 9168.00, True, False),
    ]


def test_form_jobs_handle_bucket_boundaries_and_invalid_values(spark, given):
    columns = "age gender education interest_rate"
    input_dir = given(
        FORMS,
        columns,
        (35, "Female", "Master", 10.0),
        (71, "", "master", math.nan),
        **FORM,
    )
    assert collect_sorted_rows(scoring.form_validation_errors(spark, input_dir)) == [
        (2, "age", "too_high", 4),
        (2, "education", "invalid_choice", 4),
        (2, "gender", "required", 4),
        (2, "interest_rate", "not_a_number", 4),
    ]
    assert collect_sorted_rows(scoring.form_bucket_codes(spark, input_dir)) == [
        (1, 2, 4, 2, 1, 1, 1, 0, 1)
    ]
    ratios = (0.272254, 0.703125, 0.3, 0.859375, 320_000, 13.369225, 13.017005, 0.425)
    expected = pytest.approx((1, 14520.23, *ratios, 51, 3, 2, 2 / 3, 1), abs=1e-6)
    assert collect_sorted_rows(scoring.form_affordability(spark, input_dir)) == [
        expected
    ]

    feature_names = [
        "gender_Male",
        "loan_type_Auto",
        "total_loans",
        "credit_score_is_missing",
        "verification_score",
    ]
    given(
        MODEL_FEATURES,
        "feature_index feature",
        *enumerate(feature_names, start=1),
        model_version="v1",
    )
    assert collect_sorted_rows(scoring.form_feature_vector(spark, input_dir)) == [
        (1, [0, 1, 1, 0, 3])
    ]


def test_decline_reasons(spark, given):
    given(MODEL_VERSIONS, "model_version intercept", ("v11", 0.0))
    feature_rows = [
        (1, "age", -1.0, 40.0, 10.0, 40.0),
        (2, "dependents", 1.0, 1.0, 1.0, 1.0),
    ]
    given(
        MODEL_FEATURES,
        "feature_index feature weight center spread train_mean",
        *feature_rows,
        model_version="v11",
    )
    input_dir = given(
        FORMS, "age dependents", (40, 1), (30, 1), (30, 3), (41, 1), **FORM
    )
    assert collect_sorted_rows(scoring.decline_reasons(spark, input_dir)) == [
        pytest.approx(
            ("Auto", reason, 1, 1 / 3, probability, contribution, 450_000), abs=1e-6
        )
        for reason, probability, contribution in [
            ("age", 0.731059, 1),
            ("dependents", 0.952574, 2),
            ("none", 0.5, 0),
        ]
    ]


def test_segment_thresholds(spark, given):
    given(
        LOANS,
        "loan_type is_default",
        ("Auto", False),
        ("Auto", True),
        (None, False),
        (None, True),
    )
    input_dir = given(
        SCORES,
        "loan_id probability",
        (1, 0.1),
        (2, 0.3),
        (3, 0.6),
        (4, 0.9),
        model_version="v1",
    )
    assert collect_sorted_rows(evaluation.segment_thresholds(spark, input_dir)) == [
        ("v1", "Auto", 2, 1, 0.11, 0, 0.11, 0, 0),
        ("v1", "Unknown", 2, 1, 0.61, 0, 0.11, 10_000, 10_000),
    ]


def test_default_labels_count_only_elapsed_days_past_due(spark, given):
    given(LOANS, "is_default", [True], [True], [False])
    repayments = [
        (1, "2025-10-02", 90),
        (1, "2025-11-02", 0),
        (2, "2025-10-03", 120),
        (3, "2026-01-01", 0),
    ]
    input_dir = given(REPAYMENTS, "loan_id due_date days_past_due", *repayments)
    assert collect_sorted_rows(portfolio.derive_default_labels(spark, input_dir)) == [
        (1, True, True, date(2025, 12, 31), True, date(2025, 12, 1), True),
        (2, True, False, None, True, date(2025, 12, 2), False),
        (3, False, None, None, None, None, None),
    ]


def test_expected_loss_uses_latest_valid_score_and_last_paid_installment_balance(
    spark, given
):
    given(
        LOANS,
        "status",
        ["Active"],
        ["Disbursed"],
        ["Active"],
        ["Closed"],
        loan_amount=5000,
    )
    given(
        SCORES,
        "loan_id probability",
        (1, 0.9),
        (1, 0.5),
        (1, math.nan),
        (2, 0.1),
        model_version="v12",
    )
    repayments = [
        (1, 2, "2025-02-01", 1000),
        (1, 1, "2025-03-01", 2000),
        (1, 3, None, 10),
        (2, 1, "2025-01-01", -5),
    ]
    input_dir = given(
        REPAYMENTS,
        "loan_id installment_number payment_date outstanding_balance",
        *repayments,
    )
    assert collect_sorted_rows(portfolio.expected_credit_loss(spark, input_dir)) == [
        (1, "Unknown", 0.5, 1000, pytest.approx(335)),
        (2, "Unknown", 0.1, 0, 0),
        (3, "Unknown", None, 5000, None),
    ]


def test_feature_drift_report_detects_null_rate_change(spark, given, tmp_path):
    given(CUSTOMERS, "age", [30])
    given(CREDIT_PULLS, "")
    loans = [
        ("2024-12-31", 10),
        ("2024-12-31", None),
        *[("2025-01-01", 10)] * 3,
        ("2025-03-31", None),
    ]
    input_dir = given(LOANS, "application_date interest_rate", *loans, customer_id=1)
    output_dir = f"{tmp_path}/out"
    report = collect_by_key(
        monitoring.feature_drift_report(spark, input_dir, output_dir), "feature"
    )
    assert list(report["interest_rate"].values())[2:] == pytest.approx(
        [2, 4, math.log(3) / 4, 0.5, 0.25]
    )
    assert (len(report), report["age"]["psi"]) == (45, 0)

    rerun_df = monitoring.feature_drift_report(
        spark, input_dir, cutoff=date(2025, 2, 1), baseline_dir=output_dir
    )
    assert rerun_df.select("baseline_loans", "loans").distinct().collect() == [(2, 1)]
