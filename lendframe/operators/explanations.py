"""Explain model scores with feature contributions and importances. Model inputs are read from ``features``."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendframe.frames import create_small_dataframe
from lendframe.functions.bands import DEFAULT_THRESHOLD
from lendframe.functions.batches import from_matrix, to_arrays, to_matrix
from lendframe.functions.columns import nested_literal, alias_columns
from lendframe.functions.text import display_name
from lendframe.models.model import Model
from lendframe.operators.preprocessing import ONE_HOT_COLUMNS

# Contributions of this magnitude or less, in log-odds, are not reported as reasons.
NEGLIGIBLE_CONTRIBUTION = 0.001

_REASONS_DDL = """array<struct<
    reason_rank: int, feature: string, display_name: string, feature_value: double, contribution: double,
    direction: string, impact_pct: double>>"""


def compute_contributions(model: Model, features_col: str = "features") -> Column:
    """Return an array column of per-feature contributions, relative to the model's ``base_log_odds``."""
    explain = model.explainer()
    num_features = len(model.inputs)

    @F.arrow_udf("array<double>")
    def contributions_udf(batch: pa.Array) -> pa.Array:
        return from_matrix(explain(to_matrix(batch, num_features)))

    return contributions_udf(features_col)


def get_top_reasons(
    spark: SparkSession, model: Model, top_n: int, features_col: str = "features"
) -> Column:
    """Return each row's top contributions, ordered by magnitude. Ranking happens within the row, without a shuffle.

    ``impact_pct`` is a reason's bar length in a chart; square-root scaling keeps small contributions visible.
    Ranking a whole batch in NumPy is several times faster than Spark's array functions, which are interpreted.
    """
    names_df = create_small_dataframe(
        spark, [[name] for name in model.input_names], "feature string"
    )
    names, labels = zip(
        *names_df.select("feature", display_name("feature", ONE_HOT_COLUMNS)).collect(),
        strict=True,
    )
    explain = model.explainer()

    @F.arrow_udf(_REASONS_DDL)
    def top_reasons_udf(batch: pa.Array) -> pa.Array:
        values = to_matrix(batch, len(names))
        contributions = explain(values)
        top_indices = np.argsort(-abs(contributions), axis=1, kind="stable")[:, :top_n]
        top_contributions = np.take_along_axis(contributions, top_indices, axis=1)
        is_reason = abs(top_contributions) > NEGLIGIBLE_CONTRIBUTION
        (row_idx, rank), feature_idx, selected = (
            is_reason.nonzero(),
            top_indices[is_reason],
            top_contributions[is_reason],
        )
        fields = {
            "reason_rank": (rank + 1).astype(np.int32),
            "feature": pa.array(names).take(feature_idx),
            "display_name": pa.array(labels).take(feature_idx),
            "feature_value": values[row_idx, feature_idx],
            "contribution": selected,
            "direction": pa.array(["decreases_risk", "increases_risk"]).take(
                (selected > 0).astype(int)
            ),
            "impact_pct": (
                100 * np.sqrt(abs(selected / top_contributions[row_idx, 0]))
            ).round(2),
        }
        return to_arrays(
            pa.record_batch(fields).to_struct_array(), is_reason.sum(axis=1)
        )

    return top_reasons_udf(features_col)


def explode_top_reasons(
    applications: DataFrame, key: str, model: Model, top_n: int
) -> DataFrame:
    """Explode the output of ``get_top_reasons`` into one row per application and rank."""
    # With plain ``inline``, Spark would evaluate the UDF a second time just to filter out rows with no reasons.
    reasons = F.inline_outer(get_top_reasons(applications.sparkSession, model, top_n))
    return applications.select(key, reasons).filter("reason_rank IS NOT NULL")


def explode_top_importances(
    applications: DataFrame, key: str, model: Model, top_n: int
) -> DataFrame:
    """Return each application's values for the model's most important features, as a cheap alternative to reasons."""
    top_features = [
        {
            "reason_rank": rank,
            "at": model.input_names.index(name),
            "feature": name,
            "importance": importance,
            "share": share,
        }
        for rank, (name, importance, share) in enumerate(
            model.importances()[:top_n], start=1
        )
        if importance > 0
    ]
    ddl = "array<struct<reason_rank: int, at: int, feature: string, importance: double, share: double>>"
    return applications.select(
        key, "features", F.inline(nested_literal(top_features, ddl))
    ).selectExpr(
        key,
        "reason_rank",
        "feature",
        "features[at] AS feature_value",
        "importance",
        "'risk_factor' AS direction",
        "round(100 * share, 2) AS impact_pct",
    )


def summarize_decline_reasons(
    applications: DataFrame, model: Model, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Aggregate declined applications by loan type and by the feature that increased their risk most."""
    names = model.input_names
    explain = model.explainer()

    @F.arrow_udf("struct<reason: string, contribution: double>")
    def main_reason_udf(batch: pa.Array) -> pa.Array:
        contributions = explain(to_matrix(batch, len(names)))
        max_contributions = contributions.max(axis=1)
        feature_idx = np.where(
            max_contributions > NEGLIGIBLE_CONTRIBUTION,
            contributions.argmax(axis=1),
            len(names),
        )
        fields = {
            "reason": pa.array([*names, "none"]).take(feature_idx),
            "contribution": max_contributions,
        }
        return pa.record_batch(fields).to_struct_array()

    # Filter inside the aggregates rather than before them, so that Spark does not compute the features twice.
    declined_filter = f"FILTER (WHERE probability >= {threshold!r}D)"
    aggs = {
        "mean_probability": f"avg(probability) {declined_filter}",
        "mean_contribution": f"avg(main.contribution) {declined_filter}",
        "amount_requested": f"sum(loan_amount) {declined_filter}",
    }
    reason_stats = (
        applications.withColumns(
            {
                "probability": model.probability("features"),
                "main": main_reason_udf("features"),
            }
        )
        .groupBy("loan_type", *alias_columns(main_reason="main.reason"))
        .agg(*alias_columns(forms=f"count(*) {declined_filter}", **aggs))
        .filter("forms > 0")
    )
    share = "forms / sum(forms) OVER (PARTITION BY loan_type) AS share"
    return reason_stats.selectExpr("loan_type", "main_reason", "forms", share, *aggs)


def rank_feature_importances(model_features: DataFrame) -> DataFrame:
    """Rank features by absolute weight, with shares and display names. Each window partition holds one model version."""
    version_window = Window.partitionBy("model_version")
    importance = F.abs("weight")
    return model_features.select(
        "model_version",
        "feature",
        *alias_columns(
            display_name=display_name("feature", ONE_HOT_COLUMNS),
            importance=importance,
            importance_normalized=F.try_divide(
                importance, F.sum(importance).over(version_window)
            ),
            importance_rank=F.row_number().over(
                version_window.orderBy(importance.desc(), "feature_index")
            ),
        ),
    )
