"""Bucket ages, scores, terms, rates and probabilities into labelled bands."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendframe.functions.columns import Expression, to_column, nested_literal


@dataclass(frozen=True)
class Bands:
    """Labels for consecutive numeric ranges, in ascending order, and the boundaries between them."""

    labels: tuple[str, ...]
    limits: tuple[float, ...]
    limit_in_lower_band: bool = False
    null_label: str | None = None

    def label(self, value: Expression) -> Column:
        """Return the label of the band containing the value."""
        value = to_column(value)
        case_expr = F.when(value.isNull(), self.null_label)
        for label, limit in zip(self.labels, self.limits, strict=False):
            case_expr = case_expr.when(
                value <= limit if self.limit_in_lower_band else value < limit, label
            )
        return case_expr.otherwise(self.labels[-1])

    def rank(self, label: Expression) -> Column:
        """Return the zero-based index of the band with this label."""
        return F.array_position(F.lit(list(self.labels)), to_column(label)) - 1


# Bands used as model features. Nulls map to the most conservative band.
ADULT_AGE = 18
AGE_GROUPS = Bands(
    ("Young", "Early_Career", "Mid_Career", "Pre_Retirement", "Senior"),
    (25, 35, 50, 60),
    limit_in_lower_band=True,
    null_label="Senior",
)
CREDIT_SCORE_TIERS = Bands(
    ("Very_Poor", "Poor", "Fair", "Good", "Excellent"),
    (550, 650, 700, 750),
    null_label="Very_Poor",
)
UTILIZATION_BUCKETS = Bands(
    ("Low", "Moderate", "High", "Critical"),
    (0.30, 0.60, 0.80),
    limit_in_lower_band=True,
    null_label="Critical",
)
TERM_BUCKETS = Bands(
    ("Short", "Medium", "Long", "Very_Long"),
    (12, 60, 120),
    limit_in_lower_band=True,
    null_label="Very_Long",
)
RATE_TIERS = Bands(
    ("Prime", "Near_Prime", "Subprime", "Deep_Subprime"),
    (10, 15, 20),
    limit_in_lower_band=True,
    null_label="Deep_Subprime",
)

# Risk category -> (recommended action, display colour, description), ordered from low to high risk.
RISK_CATEGORIES = {
    "Low Risk": (
        "Auto-Approve",
        "#10b981",
        "Default is unlikely; the loan can be approved as it is.",
    ),
    "Medium Risk": (
        "Manual Review",
        "#f59e0b",
        "Default is possible; an underwriter should look at the reasons.",
    ),
    "High Risk": (
        "Decline / Escalate",
        "#ef4444",
        "Default is too likely to approve without further checks.",
    ),
}
FIXED_RISK_BANDS = Bands(tuple(RISK_CATEGORIES), (0.20, 0.50))
LOW_RISK_SHARE_OF_THRESHOLD = 0.4
DEFAULT_THRESHOLD = 0.5


def age_group(age: Expression) -> Column:
    """Return the borrower's age group. Ages below ``ADULT_AGE`` are invalid and treated as null."""
    age = to_column(age)
    return AGE_GROUPS.label(F.when(age >= ADULT_AGE, age))


def build_threshold_risk_bands(threshold: float) -> Bands:
    """Build risk bands relative to a model's decision threshold."""
    return Bands(
        tuple(RISK_CATEGORIES), (LOW_RISK_SHARE_OF_THRESHOLD * threshold, threshold)
    )


def risk_guidance(risk_category: Expression) -> dict[str, Column]:
    """Return the ``recommended_action``, ``risk_color`` and ``description`` columns for a risk category."""
    category = to_column(risk_category)
    return {
        name: nested_literal(
            {key: guidance[index] for key, guidance in RISK_CATEGORIES.items()},
            "map<string, string>",
        )[category]
        for index, name in enumerate(
            ("recommended_action", "risk_color", "description")
        )
    }


def count_thresholds_reached(column: str, thresholds: Sequence[float]) -> Column:
    """Count the thresholds that the column's value meets or exceeds."""
    return F.expr(
        " + ".join(f"int({column} >= {threshold})" for threshold in thresholds)
    )


def count_thresholds_exceeded(column: str, thresholds: Sequence[float]) -> Column:
    """Count the thresholds that the column's value strictly exceeds."""
    return F.expr(
        " + ".join(f"int({column} > {threshold})" for threshold in thresholds)
    )
