"""Tests that streaming jobs converge to the batch result regardless of arrival order or interruptions."""

import re
import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lendframe.sources import schemas, tables
from lendframe.streaming import bureau, final_tables_sql, repayments, runner, scores
from tests.odd_tables import copy_tables
from tests.support import (
    assert_matches_sql,
    append_rows,
    get_physical_plan,
    collect_records,
)

STREAMS = {
    repayments.stream_repayment_counters: (
        schemas.REPAYMENTS,
        final_tables_sql.REPAYMENT_COUNTERS,
    ),
    repayments.stream_monthly_delinquency: (
        schemas.REPAYMENTS,
        final_tables_sql.MONTHLY_DELINQUENCY,
    ),
    repayments.stream_late_streak_alerts: (
        schemas.REPAYMENTS,
        final_tables_sql.LATE_STREAK_ALERTS,
    ),
    repayments.stream_closed_month_lateness: (schemas.REPAYMENTS, None),
    bureau.stream_latest_bureau: (schemas.CREDIT_PULLS, final_tables_sql.LATEST_BUREAU),
    scores.stream_daily_risk_mix: (schemas.SCORES, final_tables_sql.DAILY_RISK_MIX),
    scores.stream_score_requests: (
        schemas.REQUESTS,
        final_tables_sql.REQUEST_RESPONSES,
    ),
    scores.serve_through_rollbacks: (
        schemas.REQUESTS,
        final_tables_sql.RESPONSES_WITH_ROLLBACKS,
    ),
}
STATIC_TABLES = (
    schemas.LOANS,
    schemas.MODEL_VERSIONS,
    schemas.MODEL_FEATURES,
    schemas.MODEL_TREES,
)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_recovers_from_crash_with_out_of_order_and_duplicate_input(
    spark, data_dir, tmp_path, monkeypatch, job
):
    table, sql = STREAMS[job]
    rows = pq.read_table(f"{data_dir}/{table.name}.parquet")
    rows = rows.take(np.random.default_rng(1).permutation(len(rows)))
    input_dir = copy_tables(data_dir, tmp_path / "in", *STATIC_TABLES)
    output_dir = str(tmp_path / "out")
    job(spark, append_rows(input_dir, table, rows[: len(rows) // 2]), output_dir)

    original_run_stream = runner.run_stream

    def crash_after_writing(stream, write_batch, **options):
        def write_then_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise InterruptedError("stopped before the batch was checkpointed")

        original_run_stream(stream, write_then_crash, **options)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(runner, "run_stream", crash_after_writing)
        job(spark, append_rows(input_dir, table, rows[len(rows) // 3 :]), output_dir)
    if sql:
        assert_matches_sql(job(spark, input_dir, output_dir), sql, data_dir)
    else:
        assert_posting_counts_reconcile(
            job(spark, input_dir, output_dir),
            output_dir,
            len(rows["repayment_id"].unique()),
        )


def assert_posting_counts_reconcile(closed_months_df, output_dir, expected_count):
    months = collect_records(closed_months_df)
    ledger = collect_records(
        closed_months_df.sparkSession.read.parquet(
            f"{output_dir}/closed_month_lateness/postings"
        )
    )
    last_closed_month = max(month["due_month"] for month in months)
    published_count = sum(
        month["postings"] + month["too_late_postings"] for month in months
    )
    after_closing_count = sum(
        posting["arrival"] == "after_closing" for posting in ledger
    )
    pending_count = sum(posting["due_month"] > last_closed_month for posting in ledger)
    assert min(published_count, after_closing_count, pending_count) > 0
    assert published_count + after_closing_count + pending_count == expected_count


def test_deduplication_groups_low_cardinality_columns_in_shuffle_and_preserves_schema(
    spark, data_dir
):
    columns = ["repayment_id", "payment_date", "amount_paid", "is_late"]
    postings_df = tables.read_stream(spark, data_dir, schemas.REPAYMENTS).select(
        *columns
    )
    deduplicated_df = runner.deduplicate_stream(postings_df, "repayment_id")
    (shuffle_input,) = re.findall(
        r"\(\d+\) Exchange\nInput (.*)", get_physical_plan(deduplicated_df)
    )
    assert re.findall(r"(\w+)#", shuffle_input) == [
        "repayment_id",
        "amount_paid",
        "payment_date",
        "is_late",
    ]
    assert deduplicated_df.schema == postings_df.schema


def test_counters_handle_empty_input_nulls_and_duplicate_ids_across_restarts(
    spark, tmp_path
):
    def append_and_run(*rows):
        input_dir = append_rows(tmp_path / "in", schemas.REPAYMENTS, list(rows))
        return sorted(
            repayments.stream_repayment_counters(
                spark, input_dir, f"{tmp_path}/out"
            ).collect()
        )

    keys_only = {"repayment_id": 1, "loan_id": 1}
    without_id = {"loan_id": 2, "amount_paid": 5, "is_partial": True}
    missed_payment = {
        "repayment_id": 2,
        "loan_id": 2,
        "amount_paid": 0,
        "days_past_due": 90,
        "is_late": True,
    }
    expected = [
        (1, 1, 0, 0, 0, None, None, None, 0.0, False),
        (2, 2, 1, 1, 1, 90, 5, None, 0.5, True),
    ]
    assert append_and_run() == []
    assert append_and_run(keys_only, keys_only, without_id, missed_payment) == expected
    assert (
        append_and_run(missed_payment, without_id, keys_only | {"loan_id": 3})
        == expected
    )


def test_multi_file_backlog_closes_same_months_as_single_file(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "STREAM_BYTES_PER_CORE", 1)
    rows = pq.read_table(f"{data_dir}/repayment_history.parquet")
    for bucket in range(6):
        append_rows(
            tmp_path,
            schemas.REPAYMENTS,
            rows.filter(rows["loan_id"].to_numpy() % 6 == bucket),
        )
    closed_months_df = repayments.stream_closed_month_lateness(spark, str(tmp_path))
    assert_matches_sql(
        closed_months_df, final_tables_sql.CLOSED_MONTH_LATENESS, data_dir
    )


def test_running_stream_processes_new_files_until_stopped(spark, tmp_path):
    def make_pull_rows(credit_id, pull_date):
        return [
            {"credit_id": credit_id, "customer_id": 1, "bureau_pull_date": pull_date}
        ]

    input_dir = append_rows(
        tmp_path / "in", schemas.CREDIT_PULLS, make_pull_rows(1, "2025-03-01")
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            bureau.stream_latest_bureau,
            spark,
            input_dir,
            f"{tmp_path}/out",
            trigger_seconds=1,
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for rows in (
                make_pull_rows(2, "2025-06-01"),
                make_pull_rows(3, "2025-01-01"),
            ):
                append_rows(input_dir, schemas.CREDIT_PULLS, rows)
                query.processAllAvailable()
        finally:
            query.stop()
    assert [row.credit_id for row in future.result().collect()] == [2]


def test_month_is_published_once_and_late_arriving_postings_are_counted(
    spark, tmp_path
):
    def make_posting(key, due_date, created_at):
        base_fields = {"loan_id": 1, "is_late": True, "days_past_due": key}
        return base_fields | {
            "repayment_id": key,
            "due_date": due_date,
            "created_at": created_at,
        }

    def append_and_run(*rows):
        input_dir = append_rows(tmp_path / "in", schemas.REPAYMENTS, list(rows))
        closed_months_df = repayments.stream_closed_month_lateness(
            spark, input_dir, f"{tmp_path}/out", allowed_delay_months=1
        )
        return [
            [row["due_month"].month, *list(row.values())[2:]]
            for row in collect_records(closed_months_df, "due_month")
        ]

    first = make_posting(1, "2025-01-31", "2025-02-01")
    misdated = [
        make_posting(key, "2052-01-01", day)
        for key, day in enumerate(["2025-02-01", "2052-01-01", None], 90)
    ]
    assert append_and_run(first, make_posting(2, "2025-02-28", None), *misdated) == []

    before_cutoff = make_posting(3, "2025-01-01", "2025-02-28 23:59:59")
    too_late = make_posting(4, "2025-01-15", "2025-03-01")
    january = [1, 2, 2, 3, 1]
    assert append_and_run(
        first, before_cutoff, too_late, make_posting(5, "2025-03-01", "2025-03-01")
    ) == [january]

    after_closing = [make_posting(key, "2025-01-15", "2025-01-20") for key in (6, 7)]
    assert append_and_run(
        *after_closing, make_posting(8, "2025-04-01", "2025-04-01")
    ) == [january, [2, 1, 1, 2, 0]]
    late_arrivals_df = spark.read.parquet(
        f"{tmp_path}/out/closed_month_lateness/postings"
    ).filter("arrival != 'in_time'")
    arrivals = dict(late_arrivals_df.select("repayment_id", "arrival").collect())
    assert arrivals == {4: "too_late", 6: "after_closing", 7: "after_closing"}
