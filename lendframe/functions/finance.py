"""Lending calculations: installments, income, utilisation and delinquency."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendframe.functions.columns import Expression, to_column


def monthly_payment(
    principal: Expression, annual_rate: Expression, months: Expression
) -> Column:
    """Compute the unrounded fixed monthly payment of an amortizing loan. ``annual_rate`` is a percentage.

    If the rate or term is not positive, the principal is divided evenly over the term (at least one month).
    """
    principal = to_column(principal).cast("double")
    months = to_column(months).cast("double")
    rate = to_column(annual_rate).cast("double") / 1200
    return F.when(
        (rate > 0) & (months > 0), principal * rate / (1 - F.pow(1 + rate, -months))
    ).when(
        rate.isNotNull() & months.isNotNull(),
        principal / F.greatest(months, F.lit(1.0)),
    )


def stored_monthly_income() -> Column:
    """Compute monthly income from ``annual_income``, rounded to 2 decimals to match the customer table."""
    return F.expr("CAST(annual_income / 12 AS decimal(12,2))")


def stored_utilization() -> Column:
    """Compute ``current_balance / total_credit_limit`` as stored in the bureau table: capped at 1, to 4 decimals."""
    return F.expr("""
        CAST(CASE WHEN (total_credit_limit > 0) IS NOT TRUE THEN 0
                  WHEN current_balance > total_credit_limit THEN 1
                  ELSE current_balance / total_credit_limit END AS decimal(16,4))
    """)


def delinquency_severity() -> Column:
    """Compute a weighted sum of the bureau's 30/60/90-day overdue counts, with higher weights for longer arrears."""
    return F.expr(
        "try_cast(overdue_30_count + 3L * overdue_60_count + 10L * overdue_90_count AS int)"
    )
