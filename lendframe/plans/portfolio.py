"""Jobs for loan portfolio reporting and risk grading."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendframe.frames import publish
from lendframe.functions.columns import alias_columns
from lendframe.operators import loan_book, outcomes, scorecards
from lendframe.operators.feature_tables import AS_OF
from lendframe.operators.outcomes import LOSS_GIVEN_DEFAULT
from lendframe.operators.scorecards import TARGET_DEFAULT_RATE
from lendframe.session import new_scratch_dir
from lendframe.sources import storage
from lendframe.sources.schemas import CUSTOMERS, LOANS, REPAYMENTS, CREDIT_PULLS, SCORES
from lendframe.sources.tables import read_tables


def portfolio_risk_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize default rate, exposure, affordability and delinquency by loan type and rate tier."""
    return loan_book.summarize_risk_by_segment(
        *read_tables(spark, data_dir, LOANS, CUSTOMERS, REPAYMENTS)
    )


def worsening_loans_watchlist(
    spark: SparkSession, data_dir: str, *, per_loan_type: int = 100
) -> DataFrame:
    """Return an early-warning list of the active loans with the fastest-rising days past due, per loan type."""
    return loan_book.find_worsening_loans(
        *read_tables(spark, data_dir, LOANS, REPAYMENTS), per_loan_type
    )


def installment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full monthly schedule for each disbursed loan, flagging installments that have been posted."""
    return loan_book.build_installment_schedule(
        *read_tables(spark, data_dir, LOANS, REPAYMENTS)
    )


def logistic_scorecard(
    spark: SparkSession, data_dir: str, *, target_rate: float = TARGET_DEFAULT_RATE
) -> DataFrame:
    """Grade loans A to F with the fixed logistic scorecard and one intercept shift towards the target default rate."""
    return scorecards.apply_logistic_scorecard(
        *read_tables(spark, data_dir, LOANS, CUSTOMERS, CREDIT_PULLS), target_rate
    )


def linear_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade loans A to F with the fixed additive scorecard and compare with the underwriters' grades."""
    return scorecards.apply_linear_scorecard(
        *read_tables(spark, data_dir, LOANS, CUSTOMERS, CREDIT_PULLS)
    )


def derive_default_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
) -> DataFrame:
    """Derive 90 and 60 days-past-due labels from each loan's repayments and compare with the stored label.

    Writes the labels to ``default_labels/`` and the positive rate for each definition to ``default_rates.json``.
    """
    output_dir = output_dir or new_scratch_dir(spark, "labels")
    derived_labels = outcomes.compute_default_labels(
        *read_tables(spark, data_dir, LOANS, REPAYMENTS), as_of
    )
    labels = publish(derived_labels, f"{output_dir}/default_labels")
    label_columns = {
        "stored": "is_default",
        "days_90": "derived_default",
        "days_60": "early_warning",
    }
    rates = labels.agg(
        *alias_columns(
            **{name: f"avg(int({column}))" for name, column in label_columns.items()}
        )
    ).first()
    storage.write_json(spark, f"{output_dir}/default_rates.json", rates.asDict())
    return labels


def expected_credit_loss(
    spark: SparkSession,
    data_dir: str,
    *,
    version: str = "v12",
    loss_given_default: float = LOSS_GIVEN_DEFAULT,
) -> DataFrame:
    """Compute each open loan's expected loss as logged probability of default * loss given default * exposure."""
    loans, repayments, scores = read_tables(spark, data_dir, LOANS, REPAYMENTS, SCORES)
    version_scores = scores.filter(F.col("model_version") == version)
    return outcomes.compute_expected_losses(
        loans, repayments, version_scores, loss_given_default
    )
