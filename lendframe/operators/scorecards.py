"""Fixed-coefficient scorecards and risk-based pricing that require no model training."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendframe.frames import materialize
from lendframe.functions.bands import Bands
from lendframe.functions.columns import alias_columns, format_sql_list, sql_literal
from lendframe.functions.finance import monthly_payment
from lendframe.functions.numeric import clip, logit, sigmoid
from lendframe.operators.borrowers import get_latest_pulls
from lendframe.operators.feature_tables import with_customer
from lendframe.sources.schemas import RISK_GRADES, SECURED_LOAN_TYPES

TARGET_DEFAULT_RATE = 0.17

# Scorecard points by employment type and loan type.
LOGISTIC_EMPLOYMENT_POINTS = {"Unemployed": 2, "Freelance": 0.8}
LOGISTIC_LOAN_TYPE_POINTS = {
    "Personal": 0.5,
    "Credit Card": 0.4,
    "Business": 0.3,
    "Home": -0.3,
}
LINEAR_EMPLOYMENT_POINTS = {"Unemployed": 0.15, "Freelance": 0.08}
LINEAR_LOAN_TYPE_POINTS = {
    "Personal": 0.08,
    "Credit Card": 0.07,
    "Business": 0.06,
    "Home": 0.02,
}

# Probability thresholds between risk grades for each scorecard.
LOGISTIC_GRADES = Bands(RISK_GRADES, (0.08, 0.15, 0.25, 0.40, 0.55))
LINEAR_GRADES = Bands(RISK_GRADES, (0.10, 0.20, 0.35, 0.50, 0.65))

# Annual interest rates in percent: base rates by loan type and bounds on the offered rate.
BASE_RATES = {"Home": 8.5, "Auto": 10, "Gold": 9, "Education": 10.5}
UNSECURED_BASE_RATE = 17
OFFERED_RATE_LIMITS = (5, 36)


def _lookup_points(
    column_name: str, points_by_value: Mapping[str, float], otherwise: str | float
) -> Column:
    """Map the column's values to points. Nulls and unmapped values fall back to ``otherwise``."""
    when_clauses = " ".join(
        f"WHEN {sql_literal(value)} THEN {points}"
        for value, points in points_by_value.items()
    )
    return F.expr(f"CASE {column_name} {when_clauses} ELSE {otherwise} END")


def _get_scorable_loans(
    loans: DataFrame, customers: DataFrame, pulls: DataFrame
) -> DataFrame:
    """Return loans with a debt-to-income ratio, a matching customer and a credit score on the latest bureau pull."""
    customer_columns = ("age", "annual_income", "employment_type", "years_employed")
    bureau_columns = ("credit_score", "overdue_30_count", "overdue_90_count")
    scored_customers = customers.join(
        get_latest_pulls(pulls, *bureau_columns).filter("credit_score IS NOT NULL"),
        "customer_id",
    )
    return with_customer(
        loans.filter("dti_ratio IS NOT NULL"),
        scored_customers,
        *customer_columns,
        *bureau_columns,
    )


def apply_logistic_scorecard(
    loans: DataFrame,
    customers: DataFrame,
    pulls: DataFrame,
    target_rate: float = TARGET_DEFAULT_RATE,
) -> DataFrame:
    """Return each loan's default probability, raw and after one log-odds shift towards ``target_rate``, and its grade."""
    # Each numeric feature is standardised with a fixed center and spread, then weighted.
    base_score = F.expr("""
        -1 - (credit_score - 600D) / 150 + 0.8 * (dti_ratio - 0.3D) / 0.15
           - 0.5 * (ln(annual_income) - 13) / 1.5 - 0.15 * (age - 35D) / 12
    """)
    employment_points = _lookup_points(
        "employment_type",
        LOGISTIC_EMPLOYMENT_POINTS,
        otherwise="IF(years_employed < 1, 0.5, 0)",
    )
    loan_type_points = _lookup_points(
        "loan_type", LOGISTIC_LOAN_TYPE_POINTS, otherwise=0
    )
    arrears_points = clip("0.12D * overdue_30_count + 0.25D * overdue_90_count", 0, 1.5)
    scored = materialize(
        _get_scorable_loans(loans, customers, pulls)
        .filter("annual_income > 0")
        .dropna(subset=["age", "overdue_30_count", "overdue_90_count"])
        .select(
            "loan_id",
            (
                base_score
                + 0.5 * employment_points
                + 0.35 * loan_type_points
                + 0.45 * arrears_points
            ).alias("log_odds"),
        ),
        "scorecard",
    )
    intercept_shift = scored.select(
        logit(F.lit(target_rate)) - logit(F.avg(sigmoid("log_odds")))
    ).scalar()
    calibrated = scored.select(
        "loan_id",
        *alias_columns(
            raw_probability=sigmoid("log_odds"),
            probability=sigmoid(F.col("log_odds") + intercept_shift),
        ),
    )
    return calibrated.withColumn("grade", LOGISTIC_GRADES.label("probability"))


def apply_linear_scorecard(
    loans: DataFrame, customers: DataFrame, pulls: DataFrame
) -> DataFrame:
    """Return each loan's linear scorecard probability and grade, and whether it matches the underwriter's grade."""
    base_score = F.expr("0.35 * (900D - credit_score) / 600") + 0.20 * clip(
        "double(dti_ratio)", 0, 1
    )
    employment_points = _lookup_points(
        "employment_type",
        LINEAR_EMPLOYMENT_POINTS,
        otherwise="IF(years_employed < 1, 0.06, 0.02)",
    )
    loan_type_points = _lookup_points(
        "loan_type", LINEAR_LOAN_TYPE_POINTS, otherwise=0.04
    )
    return (
        _get_scorable_loans(loans, customers, pulls)
        .withColumn(
            "probability",
            F.round(
                clip(base_score + employment_points + loan_type_points, 0.02, 0.85), 6
            ),
        )
        .withColumn("grade", LINEAR_GRADES.label("probability"))
        .selectExpr("loan_id", "probability", "grade", "grade = risk_grade AS agrees")
    )


def compute_risk_based_prices(forms: DataFrame) -> DataFrame:
    """Compute each valid form's offered rate and installment. The rate falls one percentage point per 200 score points."""
    offered_rate = clip(
        "round(base_rate + (700 - credit_score) * 0.005, 2)", *OFFERED_RATE_LIMITS
    )
    return (
        forms.withColumn(
            "base_rate",
            _lookup_points("loan_type", BASE_RATES, UNSECURED_BASE_RATE).cast(
                "decimal(5,2)"
            ),
        )
        .withColumn("offered_rate", offered_rate.cast("decimal(5,2)"))
        .select(
            "form_id",
            "base_rate",
            "offered_rate",
            *alias_columns(
                offered_emi=F.round(
                    monthly_payment("loan_amount", "offered_rate", "loan_term_months"),
                    2,
                ),
                above_request="offered_rate > interest_rate",
                is_secured=f"loan_type IN {format_sql_list(SECURED_LOAN_TYPES)}",
            ),
        )
    )
