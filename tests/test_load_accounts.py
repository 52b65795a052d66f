"""Tests that load reconciliation covers every row without rescanning the data for row counts."""

from decimal import Decimal

import pytest

from lendframe.plans import ingest, ingest_sql
from lendframe.sources.schemas import (
    CUSTOMERS,
    LENDING_TABLES,
    LOANS,
    REPAYMENTS,
    CREDIT_PULLS,
)
from tests.support import (
    assert_matches_sql,
    append_rows,
    get_physical_plan,
    collect_records,
)


@pytest.fixture
def odd_folder(tmp_path):
    """Write input with nulls, duplicate valid and invalid rows, a primary key conflict, and a fully invalid table."""
    loan = {"loan_amount": 5, "loan_term_months": 3, "interest_rate": 1}
    posting = {"repayment_id": 1, "loan_id": 1, "customer_id": 1, "amount_due": 1}
    variants = [
        {},
        {"amount_due": 2},
        {"repayment_id": None},
        {"loan_id": None},
        {"loan_id": 9, "amount_due": None},
    ]
    input_dir = tmp_path / "in"
    append_rows(
        input_dir,
        CUSTOMERS,
        [{"customer_id": key, "age": 30, "annual_income": 18} for key in (1, None)]
        + [{}],
    )
    append_rows(input_dir, CREDIT_PULLS, [{"credit_id": 1, "customer_id": 9}] * 3)
    append_rows(
        input_dir,
        LOANS,
        [
            loan | {"loan_id": 1, "customer_id": 1, "loan_purpose": purpose}
            for purpose in ("", None)
        ],
    )
    return append_rows(
        input_dir, REPAYMENTS, [posting | variant for variant in variants] * 2
    )


def test_reconciles_null_duplicate_and_rejected_rows(spark, odd_folder):
    reconciliation = collect_records(
        ingest.load_lending_tables(spark, odd_folder), "table_name"
    )
    assert [list(row.values()) for row in reconciliation] == [
        ["credit_history", 3, 2, 0, 1, 0, None],
        ["customers", 3, 0, 1, 0, 2, Decimal(3)],
        ["loan_applications", 2, 0, 0, 0, 2, None],
        ["repayment_history", 10, 5, 1, 1, 3, None],
    ]


def test_empty_tables_report_zero_counts(spark, tmp_path):
    for table in LENDING_TABLES:
        input_dir = append_rows(tmp_path, table, [])
    assert_matches_sql(
        ingest.load_lending_tables(spark, input_dir),
        ingest_sql.LOAD_RECONCILIATION,
        input_dir,
    )


def test_load_runs_one_extra_query_with_loan_and_posting_counts_pushed_down(
    spark, odd_folder, monkeypatch
):
    df_class, plans = type(spark.range(0)), []

    def capture_plan(action):
        def wrapper(df):
            plans.append(get_physical_plan(df))
            return action(df)

        return wrapper

    for name in ("collect", "count"):
        monkeypatch.setattr(df_class, name, capture_plan(getattr(df_class, name)))
    ingest.load_lending_tables(spark, odd_folder)
    assert [plan.count("PushedAggregation: [COUNT(*)]") for plan in plans] == [2]
    assert "parquet" in spark.conf.get("spark.sql.sources.useV1SourceList")
