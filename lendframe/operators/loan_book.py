"""Loan book views: installment schedules, risk by segment and the early-warning watchlist."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendframe.functions.bands import RATE_TIERS
from lendframe.functions.columns import alias_columns, format_sql_list
from lendframe.functions.text import fill_null_category
from lendframe.operators.feature_tables import with_customer
from lendframe.operators.ordering import key_ranges, with_row_numbers
from lendframe.operators.repayments import (
    DPD_TREND_SQL,
    deduplicate_postings,
    get_recent_payments,
)
from lendframe.session import get_shuffle_partitions
from lendframe.sources.schemas import DISBURSED_STATUSES, TERM_LIMITS

_LARGE_TOP_N_THRESHOLD = 1000


def assign_posting_keys(postings: DataFrame) -> DataFrame:
    """Deduplicate postings and assign a surrogate ``posting_key`` from 1 to n, ordered by loan, installment and ID."""
    order = ["loan_id", "installment_number", "repayment_id"]
    numbered = with_row_numbers(
        postings.distinct(),
        "posting_key",
        order=order,
        ranges=key_ranges(postings, *order),
    )
    return numbered.drop("posting_key_total")


def build_installment_schedule(loans: DataFrame, postings: DataFrame) -> DataFrame:
    """Return one row per past or future installment of each disbursed loan, with an ``is_posted`` flag.

    Each loan's postings are first aggregated into a bitmap of 64-bit words, so the join runs at loan level and the
    much larger schedule is never shuffled.
    """
    min_term, max_term = TERM_LIMITS
    bitmap_sql = ", ".join(
        f"bit_or(IF(installment_number div 64 = {word_index}, shiftleft(1L, installment_number % 64), 0))"
        for word_index in range(max_term // 64 + 1)
    )
    bitmaps = (
        postings.filter("installment_number > 0")
        .groupBy("loan_id")
        .agg(*alias_columns(posted=f"array({bitmap_sql})"))
    )
    remaining_due = F.expr(
        "greatest(emi_amount, 0) * (loan_term_months - installment_number)"
    )
    return (
        loans.filter(
            f"status IN {format_sql_list(DISBURSED_STATUSES)} AND emi_amount IS NOT NULL"
        )
        .filter(f"loan_term_months BETWEEN {min_term} AND {max_term}")
        .join(bitmaps, "loan_id", "left")
        .withColumn(
            "installment_number", F.expr("explode(sequence(1, loan_term_months))")
        )
        .select(
            "loan_id",
            "installment_number",
            *alias_columns(
                due_date="add_months(application_date, installment_number)",
                amount_due="emi_amount",
                remaining_due=remaining_due.cast("decimal(14,2)"),
                is_posted="getbit(posted[int(installment_number div 64)], installment_number % 64) <=> 1",
            ),
        )
    )


def summarize_risk_by_segment(
    loans: DataFrame, customers: DataFrame, postings: DataFrame
) -> DataFrame:
    """Aggregate default rate, exposure, debt-to-income and late payment ratios by loan type and rate tier."""
    late_ratios = (
        deduplicate_postings(postings, "loan_id", "is_late")
        .groupBy("loan_id")
        .agg(*alias_columns(late_ratio="count_if(is_late) / count(*)"))
    )
    return (
        with_customer(loans, customers, how="left_semi")
        .join(late_ratios, "loan_id", "left")
        .groupBy(
            *alias_columns(
                loan_type=fill_null_category("loan_type"),
                rate_tier=RATE_TIERS.label("interest_rate"),
            )
        )
        .agg(
            *alias_columns(
                loans="count(*)",
                borrowers="count(DISTINCT customer_id)",
                labelled_loans="count(is_default)",
                default_rate="avg(int(is_default))",
                exposure="sum(loan_amount)",
                mean_dti="avg(double(dti_ratio))",
                mean_late_ratio="avg(late_ratio)",
            )
        )
    )


def find_worsening_loans(
    loans: DataFrame, postings: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` active loans per loan type with the largest increase in days past due.

    The trend compares a loan's last three payments with the previous three.
    """
    trends = (
        get_recent_payments(
            postings, 6, "days_past_due", "is_late", "outstanding_balance"
        )
        .groupBy("loan_id")
        .agg(
            *alias_columns(
                dpd_trend=DPD_TREND_SQL,
                late_count_last_3="count_if(is_late) FILTER (WHERE recency <= 3)",
                outstanding_balance="max(outstanding_balance) FILTER (WHERE recency = 1)",
            )
        )
        .filter("dpd_trend > 0")
    )
    in_arrears = (
        postings.filter("days_past_due >= 60")
        .selectExpr("loan_id", "true AS in_arrears")
        .distinct()
    )
    watchlist = (
        loans.filter("status = 'Active'")
        .select(
            "loan_id",
            "customer_id",
            *alias_columns(loan_type=fill_null_category("loan_type")),
        )
        .join(trends, "loan_id")
        .join(in_arrears, "loan_id", "left")
    )
    # Spark applies a per-task top-N first only for small limits. For large ones, take the top N per hash bucket first.
    bucket_keys = [
        F.pmod(F.hash("loan_id"), F.lit(get_shuffle_partitions(loans.sparkSession)))
    ]
    for extra_keys in ([bucket_keys, []] if top_n >= _LARGE_TOP_N_THRESHOLD else [[]]):
        rank_window = Window.partitionBy("loan_type", *extra_keys).orderBy(
            F.desc("dpd_trend"), "loan_id"
        )
        watchlist = watchlist.withColumn("watch_rank", F.row_number().over(rank_window))
        watchlist = watchlist.filter(F.col("watch_rank") <= top_n)
    return watchlist.selectExpr(
        "loan_id",
        "customer_id",
        "loan_type",
        "watch_rank",
        "dpd_trend",
        "late_count_last_3",
        "outstanding_balance",
        "in_arrears IS TRUE AS ever_60_plus_dpd",
    )
