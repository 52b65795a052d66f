"""Numeric expressions that handle nulls and zeros safely."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendframe.functions.columns import Expression, to_column


def safe_divide(
    numerator: Expression,
    denominator: Expression,
    otherwise: Column | float | None = None,
) -> Column:
    """Return the quotient as a double, or ``otherwise`` if the denominator is null, zero or negative."""
    divisor = to_column(denominator)
    quotient = F.when(divisor > 0, to_column(numerator).cast("double") / divisor)
    return quotient if otherwise is None else quotient.otherwise(otherwise)


def clip(
    value: Expression, low: float | None = None, high: float | None = None
) -> Column:
    """Clip the value to the given bounds. Unlike ``least`` and ``greatest``, this preserves nulls."""
    clipped = value = to_column(value)
    if low is not None:
        clipped = F.when(value < low, low).otherwise(clipped)
    if high is not None:
        clipped = F.when(value > high, high).otherwise(clipped)
    return clipped


def log_amount(amount: Expression) -> Column:
    """Return the natural logarithm of a monetary amount, treating values below 1 as 1."""
    return F.ln(clip(amount, low=1))


def sigmoid(log_odds: Expression) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-to_column(log_odds)))


def logit(probability: Expression) -> Column:
    """Convert a probability to log-odds, returning null for 0 and 1."""
    probability = to_column(probability)
    return F.ln(probability) - F.log1p(-probability)


def round_aggregate(value: Expression, digits: int) -> Column:
    """Round a floating-point aggregate half away from zero, first removing noise caused by summation order."""
    return F.round(F.round(to_column(value), digits + 8), digits)
