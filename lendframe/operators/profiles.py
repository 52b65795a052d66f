"""Data profiling: missing values, class overlap, quartiles and percentile ranks."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendframe.functions.columns import alias_columns, sql_literal
from lendframe.functions.numeric import safe_divide
from lendframe.operators.borrowers import get_latest_pulls
from lendframe.operators.feature_tables import with_customer
from lendframe.operators.ordering import with_row_numbers
from lendframe.session import run_concurrently

TOP_MISSING_COLUMN_COUNT = 5

# The relative rank error of an approximate quartile is at most 1 / accuracy.
QUARTILE_ACCURACY = 10_000


def profile_missing_values(df: DataFrame, table_name: str) -> DataFrame:
    """Count and rank nulls per column in a single scan. The window processes only one row per column."""
    null_counts_sql = ", ".join(
        f"struct({sql_literal(name)} AS column_name, count(*) - count(`{name}`) AS null_count)"
        for name in df.columns
    )
    counts = df.selectExpr(
        "count(*) AS row_count", f"array({null_counts_sql}) AS columns"
    ).selectExpr(
        f"{sql_literal(table_name)} AS table_name", "row_count", "inline(columns)"
    )
    window = Window.partitionBy("table_name")
    return counts.select(
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        *alias_columns(
            null_pct=safe_divide("100 * null_count", "row_count", otherwise=0.0),
            table_null_pct=safe_divide(
                100 * F.sum("null_count").over(window),
                F.sum("row_count").over(window),
                otherwise=0.0,
            ),
            missing_rank=F.row_number().over(
                window.orderBy(F.desc("null_count"), "column_name")
            ),
        ),
    ).withColumn(
        "in_top_five",
        F.expr(f"missing_rank <= {TOP_MISSING_COLUMN_COUNT} AND null_count > 0"),
    )


def summarize_feature_table(features: DataFrame) -> DataFrame:
    """Return a one-row summary of a feature table: size, default rate, null fraction and columns with the most nulls."""
    columns = features.columns
    # Negate null counts so that one ascending sort orders by most nulls first and breaks ties by name.
    null_counts_sql = ", ".join(
        f"struct(count({name}) - count(*) AS negated, '{name}' AS name)"
        for name in columns
    )
    stats = features.agg(
        *alias_columns(
            row_count="count(*)",
            default_rate="avg(int(is_default))",
            nulls=f"sort_array(array({null_counts_sql}))",
        )
    )
    return stats.select(
        *alias_columns(
            feature_count=F.lit(len(set(columns) - {"is_default", "loan_id"}))
        ),
        "row_count",
        "default_rate",
        *alias_columns(
            null_cell_share=safe_divide(
                "aggregate(nulls, 0L, (n, c) -> n - c.negated)",
                f"row_count * {len(columns)}",
                0.0,
            ),
            most_missing=f"""
                transform(filter(slice(nulls, 1, {TOP_MISSING_COLUMN_COUNT}), c -> c.negated < 0),
                          c -> struct(c.name AS column_name, -c.negated AS null_count))
            """,
        ),
    )


def summarize_class_overlap(loans: DataFrame, pulls: DataFrame) -> DataFrame:
    """Return each outcome's share of loans and the mean and standard deviation of credit score and debt-to-income."""
    agg_exprs = {}
    for prefix, value_sql in (("score", "credit_score"), ("dti", "double(dti_ratio)")):
        agg_exprs |= {
            f"{prefix}_count": f"count({value_sql})",
            f"{prefix}_mean": f"avg({value_sql})",
            f"{prefix}_std": f"stddev_samp({value_sql})",
        }
    outcome_sql = "CASE is_default WHEN true THEN 'default' WHEN false THEN 'non_default' ELSE 'unlabelled' END"
    outcome_stats = (
        with_customer(
            loans, get_latest_pulls(pulls, "credit_score"), "credit_score", how="left"
        )
        .groupBy(*alias_columns(outcome=outcome_sql))
        .agg(*alias_columns(loans="count(*)", **agg_exprs))
    )  # At most three rows, so the unpartitioned window below is safe.
    return outcome_stats.selectExpr(
        "outcome", "loans", "loans / sum(loans) OVER () AS share", *agg_exprs
    )


def estimate_quartiles(
    df: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Return each column's approximate quartiles and its robust scaling divisor (the IQR, or 1 if that is zero)."""
    quartiles_sql = ", ".join(
        f"""struct({sql_literal(name)} AS column_name, count({name}) AS value_count,
                   percentile_approx(double({name}), array(0.25, 0.5, 0.75), {QUARTILE_ACCURACY}) AS q)"""
        for name in columns
    )
    return (
        df.selectExpr(f"array({quartiles_sql}) AS columns")
        .selectExpr("inline(columns)")
        .selectExpr(
            f"{sql_literal(table_name)} AS table_name",
            "column_name",
            "value_count",
            "q[0] AS q1",
            "q[1] AS median",
            "q[2] AS q3",
            "IF(q[2] = q[0], 1, q[2] - q[0]) AS spread",
        )
    )


def compute_percentile_ranks(df: DataFrame, key: str, **rank_columns: str) -> DataFrame:
    """For each ``output_col=input_col``, compute the fraction of non-null values that sort before each row.

    Ties are broken by ``key``, which also avoids skew by spreading a frequent value across tasks.
    """

    def rank_column(output_col: str, input_col: str) -> DataFrame:
        values = df.selectExpr(key, input_col, f"{input_col} IS NOT NULL AS has_value")
        ranked = with_row_numbers(
            values, "place", by=["has_value"], order=[input_col, key]
        )
        return ranked.selectExpr(
            key, f"IF(has_value, (place - 1) / place_total, NULL) AS {output_col}"
        )

    rank_dfs = run_concurrently(
        df.sparkSession,
        *[lambda item=item: rank_column(*item) for item in rank_columns.items()],
    )
    return reduce(lambda left, right: left.join(right, key), rank_dfs)
