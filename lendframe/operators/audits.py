"""Audit stored values by recomputing them from their inputs and reporting mismatches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendframe.functions.columns import alias_columns, matching_condition_names
from lendframe.functions.finance import monthly_payment
from lendframe.functions.numeric import clip, safe_divide
from lendframe.operators.feature_tables import with_customer

# A payment below this fraction of the amount due is partial.
FULL_PAYMENT_THRESHOLD = "0.95"

# Allowed difference between stored and recomputed values: one cent for amounts, four-decimal rounding for ratios.
AMOUNT_TOLERANCE = 0.01
RATIO_TOLERANCE = 0.00015


def audit_payment_status(postings: DataFrame) -> DataFrame:
    """Return paid postings whose days past due, late flag or partial flag do not match their dates and amounts."""
    days_late = "greatest(datediff(payment_date, due_date), 0)"
    expected = {
        "expected_dpd": days_late,
        "expected_late": f"{days_late} > 0",
        "expected_partial": f"amount_paid < {FULL_PAYMENT_THRESHOLD} * amount_due",
    }
    mismatches = {
        stored_col: f"({expected_col} IS NOT NULL AND NOT {stored_col} <=> {expected_col})"
        for stored_col, expected_col in zip(
            ("days_past_due", "is_late", "is_partial"), expected, strict=True
        )
    }
    # Deduplicate last so that only the few mismatched rows are shuffled.
    return (
        postings.filter("payment_date IS NOT NULL")
        .select("*", *alias_columns(**expected))
        .filter(" OR ".join(mismatches.values()))
        .select(
            "repayment_id",
            "loan_id",
            *expected,
            matching_condition_names(**mismatches).alias("wrong_columns"),
        )
        .distinct()
    )


def audit_loan_terms(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Return stored installments, debt-to-income and loan-to-value ratios that differ from their recomputed values."""

    def build_check(
        name: str, expected: Column, tolerance: float, *input_cols: str
    ) -> Column:
        has_inputs = F.expr(
            " AND ".join(f"{input_col} IS NOT NULL" for input_col in input_cols)
        )
        return F.struct(
            *alias_columns(
                column_name=F.lit(name),
                stored_value=f"double({name})",
                expected_value=F.when(has_inputs, expected),
                tolerance=F.lit(tolerance),
            )
        )

    term_cols = ("loan_amount", "interest_rate", "loan_term_months")
    debt_to_income = clip(
        safe_divide("emi_amount", "double(annual_income) / 12", otherwise=0.0), 0, 1
    )
    loan_to_value = safe_divide(
        "loan_amount", "IF(is_secured, collateral_value, 0)", otherwise=0.0
    )
    checks = F.array(
        build_check(
            "emi_amount", monthly_payment(*term_cols), AMOUNT_TOLERANCE, *term_cols
        ),
        build_check(
            "dti_ratio", debt_to_income, RATIO_TOLERANCE, "emi_amount", "annual_income"
        ),
        build_check(
            "ltv_ratio",
            loan_to_value,
            RATIO_TOLERANCE,
            "is_secured",
            "loan_amount",
            "collateral_value",
        ),
    )
    return (
        with_customer(loans, customers, "annual_income", how="left")
        .select("loan_id", F.inline(checks))
        .filter(
            "expected_value IS NOT NULL AND (abs(stored_value - expected_value) <= tolerance) IS NOT TRUE"
        )
        .drop("tolerance")
    )
