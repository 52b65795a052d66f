"""Tests for failure recovery, idempotency and incremental loads in jobs that maintain stored tables."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from lendframe.plans import (
    feature_store,
    feature_store_sql,
    ingest,
    ingest_sql,
    quality,
)
from lendframe.sources.keyed_table import KeyedTable
from lendframe.sources.schemas import (
    CUSTOMER_UPDATES,
    CUSTOMERS,
    LOANS,
    REPAYMENTS,
    CREDIT_PULLS,
)
from tests.odd_tables import copy_tables
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    append_rows,
    collect_records,
)


def test_customer_rejection_cascades_to_loans_and_postings(spark, tmp_path):
    loan = {"loan_amount": 5, "loan_term_months": 3, "interest_rate": 1}
    input_dir = str(tmp_path / "in")
    append_rows(
        input_dir,
        CUSTOMERS,
        [{"customer_id": n, "age": 19 - n, "annual_income": 18} for n in (1, 2)],
    )
    append_rows(input_dir, CREDIT_PULLS, [])
    append_rows(
        input_dir, LOANS, [loan | {"loan_id": n, "customer_id": n} for n in (1, 2)]
    )
    append_rows(
        input_dir,
        REPAYMENTS,
        [
            {"repayment_id": n, "loan_id": n, "customer_id": 1, "amount_due": 1}
            for n in (1, 1, 2)
        ],
    )

    ingest.load_lending_tables(spark, input_dir, f"{tmp_path}/out")
    load_summaries = collect_records(
        ingest.load_csv_tables(spark, f"{tmp_path}/out/csv", f"{tmp_path}/out"),
        "table_name",
    )
    assert [list(summary.values()) for summary in load_summaries] == [
        ["credit_history", 0, 0, 0, 0, 0, None],
        ["customers", 2, 0, 1, 0, 1, 1.5],
        ["loan_applications", 2, 0, 0, 1, 1, None],
        ["repayment_history", 3, 1, 0, 1, 1, None],
    ]
    (loaded_loan,) = collect_records(
        spark.read.parquet(f"{tmp_path}/out/tables/loan_applications.parquet")
    )
    assert (
        loaded_loan["status"],
        loaded_loan["is_default"],
        loaded_loan["collateral_value"],
    ) == ("Pending", False, 0)
    (underage_customer,) = collect_records(
        spark.read.parquet(f"{tmp_path}/out/quarantine/customers.parquet")
    )
    assert underage_customer["violations"] == [
        {"column_name": "age", "rule": "range", "bad_value": "17"}
    ]
    (orphan,) = collect_records(
        spark.read.parquet(f"{tmp_path}/out/quarantine/repayment_history.parquet")
    )
    assert orphan["missing_parents"] == ["loan_applications"]

    # Synthetic record, deliberately corrupted.
    corrupt_line = "3,forty" + "," * (len(CUSTOMERS.columns) - 2)
    (tmp_path / "out" / "csv" / "customers" / "outside.csv").write_text(
        f"{','.join(CUSTOMERS.columns)}\n{corrupt_line}\n"
    )
    ingest.load_csv_tables(
        spark, f"{tmp_path}/out/csv", f"{tmp_path}/out", single_line_records=True
    )
    corrupt_record = collect_by_key(
        spark.read.parquet(f"{tmp_path}/out/quarantine/customers.parquet"),
        "customer_id",
    )[3]
    assert corrupt_record["violations"] == [
        {"column_name": None, "rule": "type", "bad_value": corrupt_line}
    ]


def test_validated_records_are_partitioned_by_verdict_without_data_loss(
    spark, tmp_path
):
    customers = [
        {"customer_id": 1, "age": 80, "annual_income": 1},
        {"customer_id": 2, "age": 81, "gender": "male"},
    ]
    input_dir = append_rows(tmp_path / "in", CUSTOMERS, customers)
    append_rows(
        input_dir,
        CREDIT_PULLS,
        [{"credit_id": 1, "customer_id": 1, "credit_score": 999}] * 3,
    )
    assert (
        quality.borrower_rule_violations(spark, input_dir, str(tmp_path)).count() == 4
    )

    checked_dir = tmp_path / "checked"
    assert list(
        collect_by_key(
            spark.read.parquet(f"{checked_dir}/customers/verdict=passed"), "customer_id"
        )
    ) == [1]
    (rejected,) = collect_records(
        spark.read.parquet(f"{checked_dir}/customers/verdict=quarantined")
    )
    assert [violation["rule"] for violation in rejected["violations"]] == [
        "range",
        "list",
        "required",
    ]
    assert (
        spark.read.parquet(f"{checked_dir}/credit_history/verdict=quarantined").count()
        == 1
    )


def test_customer_upsert_handles_out_of_order_and_duplicate_updates(
    spark, data_dir, tmp_path
):
    updates = pq.read_table(f"{data_dir}/customer_updates.parquet").sort_by(
        [("updated_at", "descending")]
    )
    input_dir = copy_tables(data_dir, tmp_path / "in", CUSTOMERS)
    for batch in (updates[: len(updates) // 2], updates):
        merged_df = ingest.upsert_customers(
            spark, append_rows(input_dir, CUSTOMER_UPDATES, batch), f"{tmp_path}/out"
        )
    assert_matches_sql(merged_df, ingest_sql.UPSERTED_CUSTOMERS, data_dir)


def test_customer_upsert_breaks_timestamp_ties_by_highest_update_id(spark, tmp_path):
    def make_update(update_id, customer_id):
        line = f"{20 + update_id},,,,,,,100,,,,"
        return {
            "update_id": update_id,
            "customer_id": customer_id,
            "updated_at": "2025-07-01",
            "csv_line": line,
        }

    input_dir = append_rows(
        tmp_path / "in",
        CUSTOMERS,
        [{"customer_id": 3, "age": 50, "updated_at": "2025-07-01"}],
    )
    for batch in (
        [make_update(1, 1), make_update(4, 2)],
        [make_update(2, 1), make_update(3, 2), make_update(5, 3)],
    ):
        merged_df = ingest.upsert_customers(
            spark, append_rows(input_dir, CUSTOMER_UPDATES, batch), f"{tmp_path}/out"
        )
    actual = [
        (row["age"], row["change"]) for row in collect_records(merged_df, "customer_id")
    ]
    assert actual == [(22, "inserted"), (24, "inserted"), (50, "unchanged")]


def test_feature_store_without_new_rows_reports_no_change(spark, tmp_path):
    input_dir = append_rows(
        tmp_path, LOANS, [{"loan_id": 1, "customer_id": 1, "created_at": "2025-01-01"}]
    )
    append_rows(input_dir, CREDIT_PULLS, [])
    append_rows(input_dir, REPAYMENTS, [])
    assert feature_store.refresh_feature_store(spark, input_dir).collect() == [
        (1, 1, None, 1, 0, 0, None, "unchanged")
    ]


def test_feature_store_resumes_interrupted_refresh_and_rewrites_only_changed_rows(
    spark, tmp_path, monkeypatch
):
    def make_posting(key, loan_id, created_at):
        return {
            "repayment_id": key,
            "loan_id": loan_id,
            "is_late": True,
            "days_past_due": key,
            "created_at": created_at,
        }

    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    append_rows(input_dir, LOANS, [{"loan_id": n, "customer_id": n} for n in (1, 2, 3)])
    append_rows(
        input_dir,
        CREDIT_PULLS,
        [
            {
                "credit_id": 1,
                "customer_id": 3,
                "credit_score": 700,
                "bureau_pull_date": "2025-06-01",
            }
        ],
    )
    append_rows(
        input_dir,
        REPAYMENTS,
        [make_posting(1, 4, "2025-11-01"), make_posting(2, 1, "2025-12-02")],
    )

    original_upsert = KeyedTable.upsert

    def fail_before_last_write(table, rows, number, **metadata):
        if number == 1 and table.path.endswith("loans"):
            raise InterruptedError
        return original_upsert(table, rows, number, **metadata)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_before_last_write)
        feature_store.refresh_feature_store(spark, input_dir, output_dir)

    old_pull = {
        "credit_id": 2,
        "customer_id": 3,
        "credit_score": 400,
        "bureau_pull_date": "2020-01-01",
    }
    append_rows(input_dir, CREDIT_PULLS, [old_pull | {"created_at": "2025-12-09"}])
    append_rows(
        input_dir, LOANS, [{"loan_id": 4, "customer_id": 2, "created_at": "2025-12-09"}]
    )
    append_rows(
        input_dir,
        REPAYMENTS,
        [make_posting(2, 1, "2025-12-02"), make_posting(3, 1, "2025-12-09")],
    )
    for _ in range(2):
        store_df = feature_store.refresh_feature_store(spark, input_dir, output_dir)
        assert_matches_sql(
            store_df, feature_store_sql.REFRESHED_FEATURE_STORE, input_dir
        )
    assert Counter(row["change"] for row in collect_records(store_df)) == {
        "updated": 2,
        "unchanged": 1,
        "inserted": 1,
    }
    latest_commit_dir = max((tmp_path / "out" / "feature_store" / "loans").iterdir())
    assert set(
        collect_by_key(spark.read.parquet(str(latest_commit_dir)), "loan_id")
    ) == {1, 2, 4}


def test_feature_store_ingests_late_arriving_rows_and_ignores_duplicates(
    spark, tmp_path
):
    def append_batch(first_key, created_dates):
        for key, created_at in enumerate(created_dates, first_key):
            row = {"customer_id": 1, "created_at": created_at}
            append_rows(input_dir, LOANS, [row | {"loan_id": key}])
            append_rows(
                input_dir,
                CREDIT_PULLS,
                [row | {"credit_id": key, "credit_score": 600 + key}],
            )
            append_rows(
                input_dir,
                REPAYMENTS,
                [row | {"repayment_id": key, "loan_id": 1, "days_past_due": key}],
            )

    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    append_batch(1, ["2025-12-05"])
    feature_store.refresh_feature_store(spark, input_dir, output_dir)
    append_batch(1, ["2025-12-05", None, "2025-12-05", "2020-01-01"])
    store_rows = (
        feature_store.refresh_feature_store(spark, input_dir, output_dir)
        .orderBy("loan_id")
        .collect()
    )
    assert store_rows[0] == (1, 1, 604, 4, 4, 0, 4, "updated")
    assert store_rows[1:] == [
        (key, 1, 604, 4, 0, 0, None, "inserted") for key in (2, 3, 4)
    ]
