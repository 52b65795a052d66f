"""Borrower features derived from customer profiles, credit bureau pulls and loan history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendframe.functions import bands
from lendframe.functions.columns import alias_columns
from lendframe.functions.finance import (
    delinquency_severity,
    stored_monthly_income,
    stored_utilization,
)
from lendframe.functions.numeric import clip, log_amount, safe_divide
from lendframe.sources.schemas import CUSTOMERS

OVERDUE_COUNT_COLUMNS = ("overdue_30_count", "overdue_60_count", "overdue_90_count")


def get_latest_pulls(pulls: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of each customer's latest bureau pull, by pull date (nulls are oldest) and then ID.

    Uses an aggregation instead of a window, so each task shuffles only one row per customer.
    """
    latest_pull = F.expr(
        f"max_by(struct({', '.join(columns)}), struct(bureau_pull_date, credit_id)) AS pull"
    )
    return pulls.groupBy("customer_id").agg(latest_pull).select("customer_id", "pull.*")


def with_demographic_measures(customers: DataFrame) -> DataFrame:
    """Add age, income, employment stability and verification measures derived from customer profile columns."""
    income = F.expr("double(annual_income)")
    return customers.withColumns(
        {
            "age_group": bands.age_group("age"),
            "annual_income": income,
            "monthly_income": income / 12,
            "log_annual_income": log_amount(income),
            "employment_stability_ratio": safe_divide(
                "years_employed", "age", otherwise=0.0
            ),
            "income_per_dependent": safe_divide(income, "dependents", otherwise=income),
            "verification_score": F.expr(
                "int(phone_verified IS TRUE) + int(email_verified IS TRUE)"
            ),
        }
    )


def demographic_features(customers: DataFrame) -> DataFrame:
    """Compute demographic features, one row per customer."""
    return with_demographic_measures(customers).selectExpr(
        "customer_id",
        "age",
        "age_group",
        "gender",
        "marital_status",
        "dependents",
        "education",
        "employment_type",
        "annual_income",
        "monthly_income",
        "log_annual_income",
        "employment_stability_ratio",
        "income_per_dependent",
        "city_tier",
        "phone_verified",
        "email_verified",
        "verification_score",
    )


def with_bureau_measures(pulls: DataFrame) -> DataFrame:
    """Add score tier, delinquency, utilization, enquiry and thin-file measures derived from bureau pull columns."""
    # Whole cents are exact as doubles, so a balance of exactly 30% of the limit falls in the correct bucket.
    utilization = safe_divide("current_balance * 100", "total_credit_limit * 100")
    return pulls.withColumns(
        {
            "credit_score_tier": bands.CREDIT_SCORE_TIERS.label("credit_score"),
            "active_account_ratio": safe_divide(
                "active_accounts", "total_accounts", otherwise=0.0
            ),
            "delinquency_severity_score": delinquency_severity(),
            "has_serious_delinquency": F.expr("IF(overdue_90_count > 0, 1, 0)"),
            "credit_utilization": F.when(
                F.expr("total_credit_limit > 0"), clip(utilization, high=1)
            ).otherwise(0.0),
            "utilization_bucket": bands.UTILIZATION_BUCKETS.label(utilization),
            "enquiry_velocity": safe_divide(
                "enquiries_last_6m", "enquiries_last_12m", otherwise=0.0
            ),
            "is_thin_file": F.expr("IF(credit_history_length_months < 12, 1, 0)"),
        }
    )


def compute_bureau_features(pulls: DataFrame) -> DataFrame:
    """Compute credit bureau features, one row per input row."""
    return with_bureau_measures(pulls).selectExpr(
        "credit_id",
        "customer_id",
        "credit_score",
        "credit_score_tier",
        "total_accounts",
        "active_accounts",
        "closed_accounts",
        "active_account_ratio",
        *OVERDUE_COUNT_COLUMNS,
        "delinquency_severity_score",
        "has_serious_delinquency",
        "credit_utilization",
        "utilization_bucket",
        "enquiries_last_6m",
        "enquiries_last_12m",
        "enquiry_velocity",
        "credit_history_length_months",
        "is_thin_file",
    )


def with_loan_history(customers: DataFrame, loans: DataFrame, as_of: date) -> DataFrame:
    """Add each customer's loan count, defaults, exposure, product mix and recency, aggregated over all their loans."""
    as_of_sql = f"DATE '{as_of.isoformat()}'"
    history = loans.groupBy("customer_id").agg(
        *alias_columns(
            total_loans="count(*)",
            past_defaults="count_if(is_default)",
            total_loan_exposure="sum(loan_amount)",
            loans_with_amount="count(loan_amount)",
            loan_type_diversity="count(DISTINCT loan_type)",
            first_application="min(application_date)",
            loans_last_12_months=f"count_if(application_date >= add_months({as_of_sql}, -12))",
        )
    )
    months = f"int(timestampdiff(MONTH, CAST(first_application AS timestamp_ntz), CAST({as_of_sql} AS timestamp_ntz)))"
    return (
        customers.join(history, "customer_id", "left")
        .fillna(
            0,
            [
                "total_loans",
                "past_defaults",
                "loan_type_diversity",
                "loans_last_12_months",
            ],
        )
        .select(
            "*",
            *alias_columns(
                historical_default_rate="round(try_divide(past_defaults, total_loans), 4)",
                total_exposure_to_income=safe_divide(
                    "total_loan_exposure", "annual_income"
                ),
                avg_loan_amount="CAST(try_divide(total_loan_exposure, loans_with_amount) AS decimal(12,2))",
                months_since_first_loan=months,
                months_past_full_years=f"{months} % 12",
            ),
        )
        .drop("loans_with_amount", "first_application")
    )


def customer_loan_features(
    customers: DataFrame, loans: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate loans per customer, with ``as_of`` as the reference date. Customers without loans are kept."""
    return with_loan_history(customers, loans, as_of).selectExpr(
        "customer_id",
        "total_loans",
        "past_defaults",
        "historical_default_rate",
        "total_loan_exposure",
        "total_exposure_to_income",
        "avg_loan_amount",
        "loan_type_diversity",
        "months_since_first_loan",
        "months_past_full_years",
        "loans_last_12_months",
    )


def customer_latest_credit(customers: DataFrame, pulls: DataFrame) -> DataFrame:
    """Left-join each customer's profile to their latest bureau pull. Bureau columns are null if there is no pull."""
    account_cols = (
        "credit_id",
        "credit_score",
        "total_accounts",
        "active_accounts",
        *OVERDUE_COUNT_COLUMNS,
    )
    activity_cols = ("enquiries_last_6m", "credit_history_length_months")
    latest_pulls = get_latest_pulls(
        pulls, *account_cols, *activity_cols, "current_balance", "total_credit_limit"
    )
    profile_cols = CUSTOMERS.columns
    profile_cols.insert(profile_cols.index("annual_income") + 1, "monthly_income")
    return (
        customers.withColumn("monthly_income", stored_monthly_income())
        .join(
            latest_pulls.withColumn(
                "credit_utilization", stored_utilization().cast("double")
            ),
            "customer_id",
            "left",
        )
        .selectExpr(*profile_cols, *account_cols, "credit_utilization", *activity_cols)
    )
