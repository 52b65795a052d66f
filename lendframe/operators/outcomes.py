"""Derive default labels from repayment history and compute expected losses for open loans."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendframe.functions.columns import alias_columns
from lendframe.functions.numeric import clip
from lendframe.functions.text import fill_null_category
from lendframe.operators.metrics import get_latest_scores

DEFAULT_DAYS, WARNING_DAYS = 90, 60
LOSS_GIVEN_DEFAULT = 0.67


def compute_default_labels(
    loans: DataFrame, postings: DataFrame, as_of: date
) -> DataFrame:
    """Derive default and early-warning labels from when each loan first reached 90 and 60 days past due by ``as_of``.

    Labels are null for loans that have no due posting with a non-null ``days_past_due``. The aggregation only takes
    minimums, so no deduplication is needed and a later payment never clears a label.
    """
    days_since_due = f"datediff(DATE '{as_of.isoformat()}', due_date)"

    def first_delinquency_sql(days: int) -> str:
        return f"date_add(min(due_date) FILTER (WHERE least(days_past_due, {days_since_due}) >= {days}), {days})"

    labels = (
        postings.filter(
            (F.col("due_date") <= as_of) & F.col("days_past_due").isNotNull()
        )
        .groupBy("loan_id")
        .agg(
            *alias_columns(
                default_date=first_delinquency_sql(DEFAULT_DAYS),
                warning_date=first_delinquency_sql(WARNING_DAYS),
            )
        )
        .selectExpr(
            "*",
            "default_date IS NOT NULL AS derived_default",
            "warning_date IS NOT NULL AS early_warning",
        )
    )
    return loans.join(labels, "loan_id", "left").selectExpr(
        "loan_id",
        "is_default",
        "derived_default",
        "default_date",
        "early_warning",
        "warning_date",
        "derived_default = is_default AS agrees",
    )


def compute_expected_losses(
    loans: DataFrame, postings: DataFrame, scores: DataFrame, loss_given_default: float
) -> DataFrame:
    """Compute each open loan's expected loss from its latest valid score and latest outstanding principal.

    ``scores`` must come from a single model version.
    """
    balances = (
        postings.dropna(subset=["payment_date", "outstanding_balance"])
        .groupBy("loan_id")
        .agg(
            *alias_columns(
                balance="max_by(outstanding_balance, struct(installment_number, repayment_id))"
            )
        )
    )
    exposure = clip("coalesce(balance, loan_amount)", low=0).cast("decimal(12,2)")
    return (
        loans.filter("status IN ('Active', 'Disbursed')")
        .join(
            get_latest_scores(scores.filter("probability BETWEEN 0 AND 1")),
            "loan_id",
            "left",
        )
        .join(balances, "loan_id", "left")
        .select(
            "loan_id",
            *alias_columns(
                loan_type=fill_null_category("loan_type"),
                probability="probability",
                exposure=exposure,
                expected_loss=F.col("probability") * loss_given_default * exposure,
            ),
        )
    )
