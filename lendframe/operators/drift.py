"""Measure feature drift against a baseline with the population stability index (PSI)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendframe.functions.columns import alias_columns
from lendframe.operators.feature_tables import APPLICATION_FEATURES
from lendframe.operators.statistics import compute_deciles

# Numeric features are rounded before binning. Bin shares have a floor so that the logarithm is defined for empty bins.
DECIMALS = 6
MIN_BIN_SHARE = 0.0001

_NUMERIC_FEATURES = [
    name
    for name, dtype in APPLICATION_FEATURES.items()
    if dtype not in ("string", "boolean")
]


def round_features(features: DataFrame) -> DataFrame:
    """Round numeric features to the precision used for binning."""
    return features.withColumns(
        {name: F.round(name, DECIMALS) for name in _NUMERIC_FEATURES}
    )


def compute_cut_points(baseline: DataFrame) -> dict[str, list[float]]:
    """Compute the exact deciles of each numeric feature."""
    return compute_deciles(baseline, _NUMERIC_FEATURES)


def count_by_bin(
    loans: DataFrame, cut_points: Mapping[str, Sequence[float]], *group_cols: str
) -> DataFrame:
    """Count loans per ``feature`` and ``bin``. A bin is the number of cut points below the value, a category, or null."""

    def build_bin_sql(name: str) -> str:
        if name not in cut_points:
            return name
        return " + ".join(
            [
                f"IF({name} IS NULL, NULL, 0)",
                *(f"int({name} > {cut!r}D)" for cut in cut_points[name]),
            ]
        )

    binned = loans.selectExpr(
        *group_cols,
        *[f"string({build_bin_sql(name)}) AS {name}" for name in APPLICATION_FEATURES],
    )
    unpivoted = binned.unpivot(
        list(group_cols), list(APPLICATION_FEATURES), "feature", "bin"
    )
    return unpivoted.groupBy("feature", *group_cols, "bin").agg(
        *alias_columns(loans="count(*)")
    )


def align_with_baseline(
    baseline: DataFrame, recent: DataFrame, period_col: str
) -> DataFrame:
    """Return ``baseline_loans`` and ``loans`` per period for every bin present in that period or in the baseline."""
    periods = recent.select("feature", period_col).distinct()
    return (
        baseline.selectExpr("feature", "bin", "loans AS baseline_loans")
        .join(periods, "feature")
        .unionByName(recent, allowMissingColumns=True)
        .groupBy("feature", period_col, "bin")
        .agg(
            *alias_columns(
                baseline_loans="coalesce(sum(baseline_loans), 0)",
                loans="coalesce(sum(loans), 0)",
            )
        )
    )


def compute_psi(bins: DataFrame, period_col: str) -> DataFrame:
    """Compute PSI, loan counts and null shares per feature and period from the output of ``align_with_baseline``."""
    totals = bins.groupBy("feature", period_col).agg(
        *alias_columns(baseline_total="sum(baseline_loans)", total="sum(loans)")
    )
    actual = f"greatest(loans / total, {MIN_BIN_SHARE}D)"
    expected = f"greatest(baseline_loans / baseline_total, {MIN_BIN_SHARE}D)"
    return (
        bins.join(totals.filter("baseline_total > 0"), ["feature", period_col])
        .groupBy("feature", period_col)
        .agg(
            *alias_columns(
                baseline_loans="sum(baseline_loans)",
                loans="sum(loans)",
                psi=f"sum(({actual} - {expected}) * ln({actual} / {expected}))",
                baseline_null_share="sum(IF(bin IS NULL, baseline_loans / baseline_total, 0))",
                null_share="sum(IF(bin IS NULL, loans / total, 0))",
            )
        )
    )
