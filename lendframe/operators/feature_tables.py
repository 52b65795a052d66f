"""Build the per-loan feature tables used for model training."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendframe.functions import bands
from lendframe.functions.numeric import log_amount, safe_divide
from lendframe.operators import borrowers, repayments
from lendframe.operators.joins import lookup_join
from lendframe.sources.schemas import LOANS, CREDIT_PULLS

# Extraction date of the source tables, and the default reference date for time-based features.
AS_OF = date(2025, 12, 31)

# Features available at application time and their data types, in feature table column order.
APPLICATION_FEATURES = {
    "age": "int",
    "age_group": "string",
    "gender": "string",
    "marital_status": "string",
    "dependents": "int",
    "education": "string",
    "employment_type": "string",
    "annual_income": "double",
    "log_annual_income": "double",
    "employment_stability_ratio": "double",
    "income_per_dependent": "double",
    "city_tier": "int",
    "verification_score": "int",
    "credit_score": "int",
    "credit_score_tier": "string",
    "total_accounts": "int",
    "active_accounts": "int",
    "active_account_ratio": "double",
    "overdue_30_count": "int",
    "overdue_60_count": "int",
    "overdue_90_count": "int",
    "delinquency_severity_score": "int",
    "has_serious_delinquency": "int",
    "credit_utilization": "double",
    "utilization_bucket": "string",
    "enquiries_last_6m": "int",
    "enquiry_velocity": "double",
    "credit_history_length_months": "int",
    "is_thin_file": "int",
    "loan_amount": "double",
    "log_loan_amount": "double",
    "loan_term_months": "int",
    "term_bucket": "string",
    "interest_rate": "double",
    "rate_tier": "string",
    "emi_amount": "double",
    "loan_type": "string",
    "is_secured": "boolean",
    "dti_ratio": "double",
    "emi_to_income_ratio": "double",
    "loan_to_income_ratio": "double",
    "interest_to_principal_ratio": "double",
    "total_loans": "bigint",
    "total_exposure_to_income": "double",
    "loan_type_diversity": "bigint",
}

# Features that appear only in the full table, grouped by the reason they are excluded from training.
WITHHELD_FEATURES = {
    "post_loan": {
        "total_installments_due": "bigint",
        "late_payment_count": "bigint",
        "late_payment_ratio": "double",
        "partial_payment_count": "bigint",
        "partial_payment_ratio": "double",
        "missed_payment_count": "bigint",
        "avg_dpd": "double",
        "max_dpd": "int",
        "std_dpd": "double",
        "ever_90_plus_dpd": "int",
        "avg_payment_to_due_ratio": "double",
        "auto_debit_ratio": "double",
        "avg_dpd_last_3": "double",
        "late_count_last_3": "bigint",
        "avg_dpd_last_6": "double",
        "late_count_last_6": "bigint",
        "dpd_trend_3v6": "double",
        "max_consecutive_late_payments": "bigint",
    },
    "label_derived": {"past_defaults": "bigint", "historical_default_rate": "double"},
    "unselected": {
        "effective_ltv": "double",
        "months_since_first_loan": "int",
        "loans_last_12_months": "bigint",
    },
}

FULL_FEATURES = APPLICATION_FEATURES | {
    name: dtype
    for features in WITHHELD_FEATURES.values()
    for name, dtype in features.items()
}

APPLICATION_TABLE_DDL = "is_default boolean, loan_id bigint, " + ", ".join(
    f"{name} {dtype}" for name, dtype in APPLICATION_FEATURES.items()
)

_BOOKED_AMOUNT_COLUMNS = (
    "loan_amount",
    "interest_rate",
    "emi_amount",
    "collateral_value",
    "dti_ratio",
    "ltv_ratio",
)


def with_loan_measures(loans: DataFrame) -> DataFrame:
    """Add loan size, term, pricing and affordability measures. Requires the borrower's ``annual_income`` column."""
    interest = F.expr("double(emi_amount * loan_term_months - loan_amount)")
    return loans.withColumns(
        {
            "log_loan_amount": log_amount("double(loan_amount)"),
            "term_bucket": bands.TERM_BUCKETS.label("loan_term_months"),
            "rate_tier": bands.RATE_TIERS.label("interest_rate"),
            "effective_ltv": safe_divide(
                "loan_amount", "IF(is_secured, collateral_value, NULL)"
            ),
            "emi_to_income_ratio": safe_divide(
                "emi_amount", "double(annual_income) / 12"
            ),
            "loan_to_income_ratio": safe_divide("loan_amount", "annual_income"),
            "total_interest_payable": interest,
            "interest_to_principal_ratio": safe_divide(
                interest, "loan_amount", otherwise=0.0
            ),
            **{name: F.expr(f"double({name})") for name in _BOOKED_AMOUNT_COLUMNS},
        }
    )


def with_customer(
    loans: DataFrame, customers: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join the given customer columns onto loans. By default, loans with no matching customer are dropped."""
    return lookup_join(
        loans,
        customers.selectExpr("customer_id", *columns),
        "customer_id",
        how,
        row_id="loan_id",
    )


def compute_loan_features(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute size, term, pricing, collateral and affordability features for each loan with a matching customer."""
    return with_loan_measures(
        with_customer(loans, customers, "annual_income")
    ).selectExpr(
        "loan_id",
        "customer_id",
        "loan_amount",
        "loan_term_months",
        "interest_rate",
        "emi_amount",
        "loan_type",
        "is_secured",
        "collateral_value",
        "dti_ratio",
        "ltv_ratio",
        "is_default",
        "log_loan_amount",
        "term_bucket",
        "rate_tier",
        "effective_ltv",
        "emi_to_income_ratio",
        "loan_to_income_ratio",
        "total_interest_payable",
        "interest_to_principal_ratio",
    )


def loan_customer_context(
    loans: DataFrame, customers: DataFrame, pulls: DataFrame
) -> DataFrame:
    """Add the profile and latest bureau data to each loan with a matching customer. Loan columns are unchanged."""
    profile_cols = (
        "age",
        "gender",
        "education",
        "employment_type",
        "annual_income",
        "monthly_income",
        "city_tier",
    )
    bureau_cols = ("credit_score", "credit_utilization", "overdue_90_count")
    enriched_loans = with_customer(
        loans,
        borrowers.customer_latest_credit(customers, pulls),
        *profile_cols,
        *bureau_cols,
    )
    return enriched_loans.selectExpr(*LOANS.columns, *profile_cols, *bureau_cols)


def _join_borrower_features(
    customers: DataFrame, pulls: DataFrame, loans: DataFrame, as_of: date
) -> DataFrame:
    """Add borrower features to loans. The three co-partitioned customer tables are joined first, so loans join once."""
    pull_cols = [
        name
        for name in CREDIT_PULLS.columns
        if name not in ("customer_id", "bureau_pull_date", "created_at")
    ]
    bureau_features = borrowers.compute_bureau_features(
        borrowers.get_latest_pulls(pulls, *pull_cols)
    )
    borrower_features = borrowers.with_loan_history(
        borrowers.demographic_features(customers), loans, as_of
    )
    borrower_features = borrower_features.join(bureau_features, "customer_id", "left")
    return with_loan_measures(
        lookup_join(loans, borrower_features, "customer_id", row_id="loan_id")
    )


def compute_application_features(
    customers: DataFrame, pulls: DataFrame, loans: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the label, the loan ID and the 45 features that do not depend on repayments or any loan's outcome.

    Pass ``extra_cols`` to include additional loan columns.
    """
    loans = _join_borrower_features(customers, pulls, loans, AS_OF)
    return loans.selectExpr("is_default", "loan_id", *APPLICATION_FEATURES, *extra_cols)


def full_features(
    customers: DataFrame,
    pulls: DataFrame,
    loans: DataFrame,
    postings: DataFrame,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute the application features and the 23 withheld features, for monitoring an active loan portfolio.

    Repayment features use only the loan's own customer, so a posting under another customer never duplicates the loan.
    """
    features = repayments.with_repayment_behaviour(
        _join_borrower_features(customers, pulls, loans, as_of), postings
    )
    return features.selectExpr("is_default", "loan_id", *FULL_FEATURES)
