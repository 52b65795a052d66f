"""Streaming jobs for repayment postings."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendframe.frames import cached
from lendframe.functions.columns import alias_columns
from lendframe.functions.text import fill_null_category
from lendframe.operators.repayments import MISSED_PAYMENT_SQL
from lendframe.session import new_scratch_dir
from lendframe.sources import storage
from lendframe.sources.keyed_table import KeyedTable
from lendframe.sources.schemas import LOANS, REPAYMENTS
from lendframe.sources.tables import read_stream, read_table
from lendframe.streaming import runner

_DELINQUENCY_DDL = (
    "due_month date, loan_type string, postings bigint, late_count bigint, dpd_30_59 bigint, dpd_60_89 bigint, "
    "dpd_90_plus bigint, amount_due decimal(20,2), amount_paid decimal(20,2)"
)
_CLOSED_MONTH_DDL = "loan_id bigint, due_month date, postings bigint, late_count bigint, max_dpd int, too_late_postings bigint"
_LEDGER_DDL = (
    "loan_id bigint, due_month date, is_late boolean, days_past_due int, arrival string"
)


def _read_deduplicated_postings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    postings = read_stream(spark, data_dir, REPAYMENTS).select(
        "repayment_id", "loan_id", *columns
    )
    return runner.deduplicate_stream(postings, "repayment_id")


def stream_repayment_counters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    trigger_seconds: int | None = None,
) -> DataFrame:
    """Maintain per-loan counts of postings and of late, partial and missed payments in ``repayment_counters/``."""
    postings = _read_deduplicated_postings(
        spark,
        data_dir,
        "payment_date",
        "amount_paid",
        "days_past_due",
        "is_late",
        "is_partial",
    )
    counters_df = postings.groupBy("loan_id").agg(
        *alias_columns(
            postings="count(*)",
            late_count="count_if(is_late)",
            partial_count="count_if(is_partial)",
            missed_count=f"count_if({MISSED_PAYMENT_SQL})",
            max_dpd="max(days_past_due)",
            total_paid="sum(amount_paid)",
            last_payment_date="max(payment_date)",
            late_ratio="count_if(is_late) / count(*)",
            ever_90_plus_dpd="(max(days_past_due) >= 90) IS TRUE",
        )
    )
    job_dir = f"{output_dir or new_scratch_dir(spark, 'stream')}/repayment_counters"
    return runner.upsert_stream(counters_df, job_dir, "loan_id", trigger_seconds)


def stream_monthly_delinquency(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    trigger_seconds: int | None = None,
) -> DataFrame:
    """Maintain collection totals and days-past-due bands by due month and loan type in ``monthly_delinquency/``.

    Months are never finalized: a late-arriving posting updates its due month regardless of the delay. Loan types
    are read once at stream startup and cached.
    """
    loan_types_df = read_table(spark, data_dir, LOANS).select("loan_id", "loan_type")
    aggregations = alias_columns(
        postings="count(*)",
        late_count="count_if(is_late)",
        dpd_30_59="count_if(days_past_due BETWEEN 30 AND 59)",
        dpd_60_89="count_if(days_past_due BETWEEN 60 AND 89)",
        dpd_90_plus="count_if(days_past_due >= 90)",
        amount_due="sum(amount_due)",
        amount_paid="sum(amount_paid)",
    )
    job_dir = f"{output_dir or new_scratch_dir(spark, 'stream')}/monthly_delinquency"
    table = KeyedTable(
        spark, f"{job_dir}/table", ("due_month", "loan_type"), _DELINQUENCY_DDL
    )

    def update_monthly_totals(batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate so the join sees one row per loan and month, however many postings a loan has.
        with cached(
            batch_df.groupBy(
                "loan_id", *alias_columns(due_month="trunc(due_date, 'month')")
            ).agg(*aggregations)
        ) as monthly_df:
            # Materialize the cache for size statistics, so Spark broadcasts a small batch instead of shuffling loans.
            monthly_df.count()
            enriched_df = monthly_df.join(
                loan_types_df.join(monthly_df, "loan_id", "left_semi"),
                "loan_id",
                "left",
            )
            runner.add_batch_to_totals(
                table,
                enriched_df.withColumn("loan_type", fill_null_category("loan_type")),
                batch_id,
            )

    with cached(loan_types_df):
        runner.run_stream(
            _read_deduplicated_postings(
                spark,
                data_dir,
                "due_date",
                "amount_due",
                "amount_paid",
                "days_past_due",
                "is_late",
            ),
            update_monthly_totals,
            output_mode="append",
            checkpoint=f"{job_dir}/checkpoint",
            trigger_seconds=trigger_seconds,
        )
    return table.read()


def stream_late_streak_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    streak_length: int = 3,
    trigger_seconds: int | None = None,
) -> DataFrame:
    """Append an alert to ``late_streak_alerts/`` when a loan has ``streak_length`` consecutive late installments.

    Each late installment is counted once in every sliding window that contains it. A complete window receives no
    further updates, so it is emitted exactly once regardless of arrival order. State is keyed by installment rather
    than by loan alone, to avoid skew.
    """
    late_df = (
        read_stream(spark, data_dir, REPAYMENTS)
        .filter("is_late")
        .select("loan_id", "installment_number")
    )
    max_offset = streak_length - 1
    alerts_df = (
        runner.deduplicate_stream(late_df, "loan_id", "installment_number")
        .selectExpr(
            "loan_id",
            f"explode(sequence(installment_number, installment_number + {max_offset}L)) AS last",
        )
        .groupBy("loan_id", "last")
        .count()
        .filter(f"count = {streak_length}")
        .selectExpr(
            "loan_id",
            "int(last) AS installment_number",
            f"int(last - {max_offset}) AS first_installment",
        )
    )
    job_dir = f"{output_dir or new_scratch_dir(spark, 'stream')}/late_streak_alerts"
    runner.run_stream(
        alerts_df,
        partial(runner.append_batch, f"{job_dir}/table"),
        output_mode="update",
        checkpoint=f"{job_dir}/checkpoint",
        trigger_seconds=trigger_seconds,
    )
    return runner.read_appended(spark, f"{job_dir}/table", alerts_df.schema)


def stream_closed_month_lateness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    allowed_delay_months: int = 3,
    trigger_seconds: int | None = None,
) -> DataFrame:
    """Publish each loan's late count and maximum days past due to ``closed_month_lateness/``, once per due month.

    A month stays open for ``allowed_delay_months`` after it ends, and is finalized once an installment due after
    that period is seen. Each batch reads all pending files before closing any month, so a backlog gives the same
    result regardless of file order or cluster size. Due dates later than today, or than every posting timestamp in
    their batch, do not advance the watermark.

    Deduplicated postings are stored in ``postings/`` with an ``arrival`` status. Those created after their month's
    deadline are marked 'too_late', excluded from the metrics and counted in ``too_late_postings``. Those that arrive
    after their month is published are marked 'after_closing'.
    """
    job_dir = f"{output_dir or new_scratch_dir(spark, 'stream')}/closed_month_lateness"

    def close_months(batch_df: DataFrame, batch_id: int) -> None:
        watermark = _read_first_open_month(spark, job_dir, batch_id - 1)
        arrival_sql = f"""
            CASE WHEN due_month < DATE '{watermark}' THEN 'after_closing'
                 WHEN date(created_at) >= add_months(due_month, {allowed_delay_months + 1}) THEN 'too_late'
                 ELSE 'in_time' END"""
        classified_df = batch_df.withColumn(
            "due_month", F.trunc("due_date", "month")
        ).withColumn("arrival", F.expr(arrival_sql))
        # Sort by due month to enable data skipping when later batches close a month.
        written_df = runner.append_batch(
            f"{job_dir}/postings",
            classified_df.sortWithinPartitions("due_month"),
            batch_id,
        )
        next_watermark = max(
            watermark, _compute_watermark_month(written_df, allowed_delay_months)
        )

        if next_watermark > watermark:
            newly_closed_df = runner.read_appended(
                spark, f"{job_dir}/postings", _LEDGER_DDL
            ).filter(
                f"due_month >= DATE '{watermark}' AND due_month < DATE '{next_watermark}'"
            )
            aggregations = alias_columns(
                postings="count_if(arrival = 'in_time')",
                late_count="count_if(is_late AND arrival = 'in_time')",
                max_dpd="max(days_past_due) FILTER (WHERE arrival = 'in_time')",
                too_late_postings="count_if(arrival = 'too_late')",
            )
            runner.append_batch(
                f"{job_dir}/table",
                newly_closed_df.groupBy("loan_id", "due_month").agg(*aggregations),
                batch_id,
            )
        storage.write_json(
            spark,
            f"{job_dir}/open_from/{batch_id:010d}.json",
            next_watermark.isoformat(),
        )

    columns = (
        "repayment_id",
        "loan_id",
        "due_date",
        "is_late",
        "days_past_due",
        "created_at",
    )
    postings = read_stream(spark, data_dir, REPAYMENTS, whole_backlog=True).select(
        *columns
    )
    runner.run_stream(
        runner.deduplicate_stream(postings, "repayment_id"),
        close_months,
        output_mode="append",
        checkpoint=f"{job_dir}/checkpoint",
        trigger_seconds=trigger_seconds,
    )
    return runner.read_appended(spark, f"{job_dir}/table", _CLOSED_MONTH_DDL)


def _read_first_open_month(spark: SparkSession, folder: str, after_batch: int) -> date:
    if after_batch < 0:
        return date.min
    path = f"{folder}/open_from/{after_batch:010d}.json"
    return date.fromisoformat(storage.read_json(spark, path, "the first open month"))


def _compute_watermark_month(postings: DataFrame, allowed_delay_months: int) -> date:
    """Return the first open month: the month of the latest plausible due date minus ``allowed_delay_months``."""
    cutoff_df = postings.selectExpr(
        "least(max(date(created_at)) FILTER (WHERE created_at < now()), current_date())"
    )
    due_postings_df = postings.filter(F.col("due_date") <= cutoff_df.scalar())
    first_open_month = F.add_months(
        F.trunc(F.max("due_date"), "month"), -allowed_delay_months
    )
    return due_postings_df.select(first_open_month).first()[0] or date.min
