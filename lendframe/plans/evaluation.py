"""Jobs that evaluate deployed models by comparing their logged scores with loan outcomes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendframe.frames import materialize
from lendframe.functions.text import fill_null_category
from lendframe.operators import (
    calibration,
    feature_tables,
    metrics,
    oversight,
    thresholds,
)
from lendframe.operators.ordering import key_ranges
from lendframe.operators.scorecards import TARGET_DEFAULT_RATE
from lendframe.operators.thresholds import USUAL_COSTS, Costs
from lendframe.session import run_concurrently, new_scratch_dir
from lendframe.sources.csv_files import write_csv
from lendframe.sources.schemas import (
    CUSTOMERS,
    LENDING_TABLES,
    LOANS,
    MODEL_VERSIONS,
    SCORES,
)
from lendframe.sources.tables import read_table, read_tables

BY_VERSION = ("model_version",)

# Plausible false-positive costs (rejecting a good loan), from zero up to the cost of a missed default.
REJECTION_COSTS = (0, 5_000, 10_000, 20_000, 50_000, 100_000)


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.get_labelled_scores(*read_tables(spark, data_dir, SCORES, LOANS))


def _compute_score_ranges(spark: SparkSession, data_dir: str) -> Column:
    """Compute balanced score ranges from the raw log. This avoids a join and is granular enough for any subset."""
    return key_ranges(read_table(spark, data_dir, SCORES), "probability")


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return ranking and classification metrics for each model version, graded and ranked by AUC.

    Writes ``model_comparison/`` (CSV), sorted best first, with metrics rounded to 4 decimal places.
    """
    metrics_df = metrics.evaluate(
        _load_labelled_scores(spark, data_dir),
        BY_VERSION,
        _compute_score_ranges(spark, data_dir),
    )
    leaderboard_df = materialize(
        metrics.build_leaderboard(metrics_df, "model_version"), "leaderboard"
    )
    rounded_df = leaderboard_df.withColumns(
        {
            name: F.round(name, 4)
            for name, dtype in leaderboard_df.dtypes
            if dtype == "double"
        }
    )
    path = f"{output_dir or new_scratch_dir(spark, 'leaderboard')}/model_comparison"
    write_csv(rounded_df.coalesce(1).sortWithinPartitions("model_rank"), path)
    return leaderboard_df


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's full ROC and precision-recall curves, with one point per distinct score."""
    return metrics.compute_roc_curve(
        _load_labelled_scores(spark, data_dir),
        BY_VERSION,
        _compute_score_ranges(spark, data_dir),
    )


def approximate_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate AUC, Gini and KS per version without sorting. Scores within 0.0001 may be treated as ties."""
    return metrics.evaluate_approximately(
        _load_labelled_scores(spark, data_dir), BY_VERSION
    )


def monthly_model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's AUC and KS by application month, to detect performance degradation."""
    group_cols = [*BY_VERSION, "application_month"]
    scores_df = _load_labelled_scores(spark, data_dir).withColumn(
        "application_month", F.trunc("application_date", "month")
    )
    return metrics.evaluate(
        scores_df, group_cols, _compute_score_ranges(spark, data_dir)
    ).selectExpr(
        *group_cols,
        "cases",
        "defaults",
        "defaults / cases AS default_rate",
        "mean_probability",
        "auc_roc",
        "ks_statistic",
    )


def classification_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return per-class and average precision, recall and F1 for each version.

    Writes a text report with the confusion matrix for each version to ``classification_reports/``.
    """
    confusion_df = materialize(
        metrics.compute_confusion_matrix(
            _load_labelled_scores(spark, data_dir), BY_VERSION
        ),
        "confusion",
    )
    path = f"{output_dir or new_scratch_dir(spark, 'classification')}/classification_reports"
    reports_df = metrics.with_classification_text(confusion_df, "model_version").select(
        *BY_VERSION, "text"
    )
    reports_df.write.mode("overwrite").partitionBy(*BY_VERSION).text(path)
    return metrics.build_classification_report(confusion_df, "model_version")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's confusion counts, cost, precision and recall at every threshold from 0.05 to 0.95."""
    return thresholds.sweep(_load_labelled_scores(spark, data_dir), BY_VERSION)


def optimize_decision_threshold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fn_cost: int = USUAL_COSTS.fn,
    fp_cost: int = USUAL_COSTS.fp,
    tn_cost: int = USUAL_COSTS.tn,
    tp_cost: int = USUAL_COSTS.tp,
) -> DataFrame:
    """Return the threshold that minimizes business cost for each version, and its savings over the default of 0.5.

    Writes ``threshold_reports/`` (JSON) and ``threshold_series/`` (CSV, for charts), one file per version.
    """
    output_dir = output_dir or new_scratch_dir(spark, "thresholds")
    costs = Costs(fn=fn_cost, fp=fp_cost, tn=tn_cost, tp=tp_cost)
    sweep_df = materialize(
        thresholds.sweep(_load_labelled_scores(spark, data_dir), BY_VERSION, costs),
        "sweep",
    )
    optimal_df = thresholds.cheapest(sweep_df, BY_VERSION)
    report_writer = thresholds.threshold_documents(
        optimal_df, BY_VERSION, costs
    ).write.partitionBy(*BY_VERSION)
    series_df = sweep_df.select(
        *BY_VERSION, "threshold", "total_cost", "cost_millions", "recall", "precision"
    )
    series_df = series_df.sortWithinPartitions(*BY_VERSION, "threshold")
    run_concurrently(
        spark,
        lambda: report_writer.json(f"{output_dir}/threshold_reports", mode="overwrite"),
        lambda: write_csv(series_df, f"{output_dir}/threshold_series", *BY_VERSION),
    )
    return optimal_df


def cost_ratio_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    fn_cost: int = USUAL_COSTS.fn,
    fp_costs: Sequence[int] = REJECTION_COSTS,
) -> DataFrame:
    """Return each version's optimal threshold and savings for every assumed cost of rejecting a good loan."""
    return thresholds.cost_sensitivity(
        _load_labelled_scores(spark, data_dir), BY_VERSION, fn_cost, fp_costs
    )


def segment_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's optimal threshold per loan type, and its savings over a single global threshold."""
    scores_df = _load_labelled_scores(spark, data_dir).withColumn(
        "loan_type", fill_null_category("loan_type")
    )
    return thresholds.segment_thresholds(scores_df, BY_VERSION, "loan_type")


def calibrate_to_target_rate(
    spark: SparkSession, data_dir: str, *, target_rate: float = TARGET_DEFAULT_RATE
) -> DataFrame:
    """Return the log-odds shift that calibrates each version's mean probability to the target default rate."""
    return calibration.calibrate(read_table(spark, data_dir, SCORES), target_rate)


def decision_rates_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's decline and error rates by group, for fair-lending checks.

    Groups by gender, marital status, employment type and city tier, one attribute at a time.
    """
    return oversight.compute_decision_rates_by_group(
        *read_tables(spark, data_dir, SCORES, LOANS, CUSTOMERS, MODEL_VERSIONS)
    )


def champion_challenger_swaps(
    spark: SparkSession,
    data_dir: str,
    *,
    champion: str = "v11",
    challenger: str = "v12",
) -> DataFrame:
    """Return a swap-set analysis of two versions: how loans move between risk categories, and their outcomes."""
    return oversight.compute_swap_sets(
        *read_tables(spark, data_dir, SCORES, LOANS), champion, challenger
    )


def leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exclusion reason and univariate predictive power of the 23 features withheld from training."""
    return oversight.build_leakage_report(
        feature_tables.full_features(*read_tables(spark, data_dir, *LENDING_TABLES))
    )


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew, on real loans, between training features and serving features computed from a form."""
    return oversight.measure_training_serving_skew(
        *read_tables(spark, data_dir, LOANS, CUSTOMERS)
    )
