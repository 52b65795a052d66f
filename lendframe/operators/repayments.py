"""Loan repayment features: lifetime history, recent payments and late installment streaks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendframe.frames import estimate_input_bytes
from lendframe.functions.columns import alias_columns
from lendframe.functions.numeric import safe_divide, round_aggregate
from lendframe.operators.joins import is_hot_key, lookup_join
from lendframe.session import get_shuffle_partitions

MISSED_PAYMENT_SQL = "amount_paid = 0 AND payment_date IS NULL"
RECENT_WINDOW_SIZES = (3, 6, 12)
DPD_TREND_SQL = """
    round(avg(days_past_due) FILTER (WHERE recency <= 3) - avg(days_past_due) FILTER (WHERE recency IN (4, 5, 6)), 2)
"""

_LOAN_CUSTOMER_KEYS = ["loan_id", "customer_id"]
_RECENCY_ORDER = ("is_paid", "installment_number", "repayment_id")

# Installment numbers are 32-bit, so a loan has at most 2**16 blocks of 2**16 numbers each.
_BLOCK_BITS = 16

# When partitioned by loan, each task both sorts and aggregates its postings, so target half the usual rows per task.
_TASKS_PER_SHUFFLE_PARTITION = 2
_MIN_FILE_BYTES_PER_TASK = 1024 * 1024


def deduplicate_postings(
    postings: DataFrame, *columns: str, by_loan: bool = False
) -> DataFrame:
    """Deduplicate postings, selecting only ``repayment_id`` and ``columns`` to minimise shuffled data.

    ``by_loan`` partitions by loan, sorts by latest payment first and adds ``is_paid``, so downstream per-loan steps
    need no further shuffle or sort. ``columns`` must then include the loan ID, installment number and payment date.
    """
    projected = postings.selectExpr("repayment_id", *columns)
    if not by_loan:
        return projected.distinct()
    # Ordering by all columns means only exact duplicates tie, and only the first of them has row_number equal to rank.
    tiebreakers = [
        name for name in projected.columns if name not in ("loan_id", *_RECENCY_ORDER)
    ]
    recency_window = Window.partitionBy("loan_id").orderBy(
        *map(F.desc, _RECENCY_ORDER), *tiebreakers
    )
    return (
        _with_is_paid(_gather_loans(projected))
        .withColumn(
            "is_first",
            F.row_number().over(recency_window) == F.rank().over(recency_window),
        )
        .filter("is_first")
        .drop("is_first")
    )


def _gather_loans(postings: DataFrame) -> DataFrame:
    spark = postings.sparkSession
    target_partitions = max(
        estimate_input_bytes(postings) // _MIN_FILE_BYTES_PER_TASK,
        spark.sparkContext.defaultParallelism,
    )
    return postings.repartition(
        min(
            target_partitions,
            _TASKS_PER_SHUFFLE_PARTITION * get_shuffle_partitions(spark),
        ),
        "loan_id",
    )


def _with_is_paid(postings: DataFrame) -> DataFrame:
    return postings.withColumn("is_paid", F.col("payment_date").isNotNull())


def _deduplicate_full_postings(
    postings: DataFrame, *, by_loan: bool = False
) -> DataFrame:
    return deduplicate_postings(
        postings,
        "loan_id",
        "customer_id",
        "installment_number",
        "due_date",
        "payment_date",
        "amount_due",
        "amount_paid",
        "days_past_due",
        "is_late",
        "is_partial",
        "payment_method = 'Auto-Debit' AS is_auto_debit",
        by_loan=by_loan,
    )


def compute_repayment_features(
    postings: DataFrame, *, with_recent: bool = False
) -> DataFrame:
    """Aggregate the full repayment history by loan and paying customer.

    ``with_recent`` adds delinquency features for the loan's latest payments. Both feature sets then share a single
    shuffle that puts each loan in one partition, so avoid this option when postings are heavily skewed by loan.
    """
    deduplicated = _deduplicate_full_postings(postings, by_loan=with_recent)
    lifetime_aggs = alias_columns(
        total_installments_due="count(*)",
        installments_paid="count_if(amount_paid > 0)",
        late_payment_count="count_if(is_late)",
        partial_payment_count="count_if(is_partial)",
        missed_payment_count=f"count_if({MISSED_PAYMENT_SQL})",
        late_payment_ratio="round(count_if(is_late) / count(*), 4)",
        partial_payment_ratio="round(count_if(is_partial) / count(*), 4)",
        avg_dpd="round(avg(days_past_due), 2)",
        max_dpd="max(days_past_due)",
        std_dpd=round_aggregate("stddev_samp(days_past_due)", 2),
        ever_90_plus_dpd="IF(max(days_past_due) >= 90, 1, 0)",
        ever_60_plus_dpd="IF(max(days_past_due) >= 60, 1, 0)",
        avg_payment_amount="CAST(try_divide(sum(amount_paid), count(amount_paid)) AS decimal(10,2))",
        total_amount_paid="sum(amount_paid)",
        avg_payment_to_due_ratio=round_aggregate(
            F.avg(safe_divide("amount_paid", "amount_due", otherwise=1.0)), 4
        ),
        last_payment_date="max(payment_date)",
        first_late_date="min(due_date) FILTER (WHERE is_late)",
        last_late_date="max(due_date) FILTER (WHERE is_late)",
        auto_debit_count="count_if(is_auto_debit)",
        auto_debit_ratio="round(count_if(is_auto_debit) / count(*), 4)",
    )
    if with_recent:
        return _aggregate_recent_measures(
            _rank_recent_payments(
                deduplicated, max(RECENT_WINDOW_SIZES), keep_others=True
            ),
            *lifetime_aggs,
        )
    return deduplicated.groupBy(*_LOAN_CUSTOMER_KEYS).agg(*lifetime_aggs)


def get_recent_payments(postings: DataFrame, count: int, *columns: str) -> DataFrame:
    """Return each loan's latest ``count`` paid postings, with ``recency`` 1 for the most recent.

    Spark also applies the rank limit before the shuffle, so each map task sends at most ``count`` rows
    per loan.
    """
    payments = deduplicate_postings(
        postings.filter("payment_date IS NOT NULL"),
        "loan_id",
        "installment_number",
        *columns,
    )
    return _rank_recent_payments(payments.withColumn("is_paid", F.lit(True)), count)


def compute_recent_repayment_features(postings: DataFrame) -> DataFrame:
    """Compute delinquency over the last 3, 6 and 12 payments, its trend, and the loan's longest late streak."""
    columns = (*_LOAN_CUSTOMER_KEYS, "installment_number", "days_past_due", "is_late")
    payments = deduplicate_postings(
        postings.filter("payment_date IS NOT NULL"), *columns
    )
    recent_payments = _rank_recent_payments(
        payments.withColumn("is_paid", F.lit(True)), max(RECENT_WINDOW_SIZES)
    )
    # The union keeps a row for customers with only older payments on a loan. Both sides reuse the same shuffle.
    recent_features = _aggregate_recent_measures(
        recent_payments.unionByName(
            payments.select(*_LOAN_CUSTOMER_KEYS), allowMissingColumns=True
        )
    )
    longest_streaks = _compute_longest_streaks(postings)
    return lookup_join(
        recent_features,
        longest_streaks,
        "loan_id",
        "left",
        row_id="customer_id",
        hot_keys_of=postings,
    )


def with_repayment_behaviour(loans: DataFrame, postings: DataFrame) -> DataFrame:
    """Add lifetime and recent repayment features to each loan, joined on loan and customer.

    Both feature sets share one shuffle by loan; postings are rescanned only for hot keys and late installments.
    To avoid skew, postings for hot keys stay distributed across all tasks and are aggregated and ranked separately.
    """
    keyed_postings = postings.filter("loan_id IS NOT NULL AND customer_id IS NOT NULL")
    is_hot = is_hot_key(postings, "loan_id")
    regular_postings = keyed_postings.filter(~is_hot)
    hot_postings = keyed_postings.filter(is_hot)
    hot_recent_features = _aggregate_recent_measures(
        _rank_recent_payments(
            _with_is_paid(_deduplicate_full_postings(hot_postings)),
            max(RECENT_WINDOW_SIZES),
        )
    )
    hot_features = compute_repayment_features(hot_postings).join(
        hot_recent_features, _LOAN_CUSTOMER_KEYS, "left"
    )
    features = compute_repayment_features(
        regular_postings, with_recent=True
    ).unionByName(hot_features)
    payer_only_exprs = {
        f"late_count_last_{size}": f"coalesce(late_count_last_{size}, 0)"
        for size in RECENT_WINDOW_SIZES
    }
    payer_only_exprs["max_consecutive_late_payments"] = "max_consecutive_late_payments"
    return (
        loans.join(_compute_longest_streaks(postings), "loan_id", "left")
        .join(features, _LOAN_CUSTOMER_KEYS, "left")
        .withColumns(
            {
                name: F.expr(f"IF(last_payment_date IS NULL, NULL, {sql})")
                for name, sql in payer_only_exprs.items()
            }
        )
    )


def _rank_recent_payments(
    deduplicated: DataFrame, count: int, *, keep_others: bool = False
) -> DataFrame:
    """Return each loan's latest ``count`` paid postings with a ``recency`` rank. ``keep_others`` keeps the rest with a null rank."""
    sort_order = [F.desc(name) for name in _RECENCY_ORDER]
    ranked = deduplicated.withColumn(
        "recency",
        F.row_number().over(Window.partitionBy("loan_id").orderBy(*sort_order)),
    )
    is_recent = F.expr(f"is_paid AND recency <= {count}")
    if keep_others:
        return ranked.withColumn("recency", F.when(is_recent, F.col("recency"))).drop(
            "is_paid"
        )
    return ranked.filter(is_recent).drop("is_paid")


def _aggregate_recent_measures(ranked: DataFrame, *also: Column) -> DataFrame:
    agg_exprs = {}
    for size in RECENT_WINDOW_SIZES:
        agg_exprs[f"avg_dpd_last_{size}"] = (
            f"round(avg(days_past_due) FILTER (WHERE recency <= {size}), 2)"
        )
        agg_exprs[f"late_count_last_{size}"] = (
            f"count_if(is_late) FILTER (WHERE recency <= {size})"
        )
    return ranked.groupBy(*_LOAN_CUSTOMER_KEYS).agg(
        *also, *alias_columns(**agg_exprs, dpd_trend_3v6=DPD_TREND_SQL)
    )


def _compute_longest_streaks(postings: DataFrame) -> DataFrame:
    runs = _merge_runs_across_blocks(_find_runs_within_blocks(postings))
    return runs.groupBy("loan_id").agg(
        *alias_columns(max_consecutive_late_payments="max(streak_length)")
    )


def find_late_streaks(postings: DataFrame) -> DataFrame:
    """Return all runs of consecutive late installments, flagging each loan's longest (the earliest on ties)."""
    runs = _merge_runs_across_blocks(
        _with_length_rank(_find_runs_within_blocks(postings)), also="length_rank = 1"
    )
    return _with_length_rank(runs).selectExpr(
        "loan_id",
        "first_installment",
        "int(first_installment + streak_length - 1) AS last_installment",
        "int(streak_length) AS streak_length",
        "first_due_date",
        "max_dpd",
        "block IS NULL AND length_rank = 1 AS is_longest",
    )


def _find_runs_within_blocks(postings: DataFrame) -> DataFrame:
    """Find late runs within each block of installment numbers, to avoid shuffling an entire loan to one task."""
    late_installments = (
        postings.filter("is_late")
        .groupBy("loan_id", *alias_columns(first_installment="installment_number"))
        .agg(
            *alias_columns(first_due_date="min(due_date)", max_dpd="max(days_past_due)")
        )
        .selectExpr(
            "*",
            "1L AS streak_length",
            f"shiftright(first_installment, {_BLOCK_BITS}) AS block",
        )
    )
    return _merge_adjacent_runs(late_installments)


def _merge_runs_across_blocks(runs: DataFrame, also: str = "false") -> DataFrame:
    """Merge runs across blocks. Only runs at a block boundary or matching ``also`` move to the loan's null block."""
    at_boundary_sql = f"""
        shiftright(first_installment - 1L, {_BLOCK_BITS}) != block
        OR shiftright(first_installment + streak_length, {_BLOCK_BITS}) != block
    """
    return _merge_adjacent_runs(
        runs.withColumn(
            "block", F.expr(f"IF({also} OR {at_boundary_sql}, NULL, block)")
        )
    )


def _merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Merge adjacent runs in a block by grouping on the count of preceding non-late installments (gaps and islands)."""
    cumulative_window = Window.partitionBy("loan_id", "block").orderBy(
        "first_installment"
    )
    island_key = F.expr("first_installment + streak_length") - F.sum(
        "streak_length"
    ).over(cumulative_window)
    return (
        runs.withColumn("not_late_before", island_key)
        .groupBy("loan_id", "block", "not_late_before")
        .agg(
            *alias_columns(
                first_installment="min(first_installment)",
                streak_length="sum(streak_length)",
                first_due_date="min(first_due_date)",
                max_dpd="max(max_dpd)",
            )
        )
    )


def _with_length_rank(runs: DataFrame) -> DataFrame:
    length_window = Window.partitionBy("loan_id", "block").orderBy(
        F.desc("streak_length"), "first_installment"
    )
    return runs.withColumn("length_rank", F.row_number().over(length_window))
