"""Jobs that monitor feature drift and model performance over time."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendframe.frames import (
    create_empty_dataframe,
    materialize,
    publish,
    spread,
    temporary,
)
from lendframe.functions.columns import alias_columns
from lendframe.models.logistic import LogisticSetting, fit_logistic
from lendframe.models.training_set import training_set
from lendframe.operators import drift, feature_tables, metrics, point_in_time
from lendframe.operators.feature_tables import APPLICATION_FEATURES
from lendframe.operators.preprocessing import Preprocessor
from lendframe.session import run_concurrently, new_scratch_dir
from lendframe.sources import artifacts, storage
from lendframe.sources.schemas import CUSTOMERS, LOANS, CREDIT_PULLS
from lendframe.sources.tables import read_tables

_BACKTEST_DDL = "loan_id long, test_year int, is_default boolean, credit_id long, train_rows long, probability double"


def feature_drift_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = date(2025, 1, 1),
    baseline_dir: str | None = None,
) -> DataFrame:
    """Compute each model feature's population stability index (PSI) per quarter, starting at ``cutoff``.

    The baseline is all loans before ``cutoff``. Numeric features are binned at the baseline deciles and categorical
    features by value, with a separate bin for nulls. Writes the baseline to ``drift_baseline/`` and the baseline and
    quarterly bin counts to ``drift_bins/``. To reuse a previous run's baseline, pass its output directory as
    ``baseline_dir``.
    """
    output_dir = output_dir or new_scratch_dir(spark, "drift")
    baseline_path = f"{baseline_dir or output_dir}/drift_baseline"
    tables = read_tables(spark, data_dir, CUSTOMERS, CREDIT_PULLS, LOANS)
    features_with_date = feature_tables.compute_application_features(
        *tables, "application_date"
    )
    with temporary(
        drift.round_features(spread(features_with_date)), "features"
    ) as features:
        if baseline_dir is None:
            baseline_df = features.filter(F.col("application_date") < cutoff)
            cut_points = drift.compute_cut_points(baseline_df)
            share = F.col("loans") / baseline_df.count()
            publish(
                drift.count_by_bin(baseline_df, cut_points).withColumn("share", share),
                f"{baseline_path}/bins",
            )
            storage.write_json(spark, f"{baseline_path}/cut_points.json", cut_points)
        cut_points = storage.read_json(
            spark, f"{baseline_path}/cut_points.json", "a saved drift baseline"
        )
        recent_df = features.filter(F.col("application_date") >= cutoff)
        quarterly_df = recent_df.withColumn(
            "quarter_start", F.trunc("application_date", "quarter")
        )
        bin_counts = materialize(
            drift.count_by_bin(quarterly_df, cut_points, "quarter_start"), "drift"
        )
    bins = drift.align_with_baseline(
        spark.read.parquet(f"{baseline_path}/bins"), bin_counts, "quarter_start"
    )
    return drift.compute_psi(publish(bins, f"{output_dir}/drift_bins"), "quarter_start")


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate annual retraining: score each year's labelled loans with a logistic model fitted only on prior years.

    Bureau and exposure features are computed as of the application date. Saves each year's model under ``backtest/``.
    ``backtest/report.json`` lists the train and test sizes and evaluation metrics per year, plus the years skipped
    because their training data does not contain both classes.
    """
    backtest_dir = f"{output_dir or new_scratch_dir(spark, 'backtest')}/backtest"
    features = point_in_time.compute_point_in_time_features(
        *read_tables(spark, data_dir, CUSTOMERS, CREDIT_PULLS, LOANS)
    )
    labelled_df = features.filter("is_default IS NOT NULL").withColumn(
        "test_year", F.year("application_date")
    )

    def score_year(loans: DataFrame, year: int) -> DataFrame:
        train_df = loans.filter(f"test_year < {year}")
        preprocessor = Preprocessor.fit(train_df, APPLICATION_FEATURES)
        with training_set(
            preprocessor.transform(train_df), preprocessor.positions
        ) as train_set:
            model = fit_logistic(train_set, LogisticSetting("l1", 0.1))
        artifacts.save_model(spark, f"{backtest_dir}/{year}", model, preprocessor)
        score_columns = alias_columns(
            train_rows=f"{train_set.size}L", probability=model.probability("unscaled")
        )
        test_df = preprocessor.transform(loans.filter(f"test_year = {year}"))
        return test_df.select(
            "loan_id", "test_year", "is_default", "credit_id", *score_columns
        )

    with temporary(spread(labelled_df), "features") as loans:
        year_labels = loans.select("test_year", "is_default").distinct().collect()
        years = sorted({year for year, _ in year_labels})
        skipped = [
            year
            for year in years
            if len({label for loan_year, label in year_labels if loan_year < year}) < 2
        ]
        scored_dfs = run_concurrently(
            spark,
            *[
                partial(score_year, loans, year)
                for year in years
                if year not in skipped
            ],
        )
        predictions = publish(
            reduce(
                DataFrame.union,
                scored_dfs,
                create_empty_dataframe(spark, _BACKTEST_DDL),
            ),
            f"{backtest_dir}/scores",
        )

    metric_columns = (
        "cases AS test_rows",
        "defaults / cases AS default_rate",
        "auc_roc",
        "gini",
        "ks_statistic",
    )
    yearly_metrics = metrics.evaluate(
        predictions, ["test_year", "train_rows"]
    ).selectExpr("test_year", "train_rows", *metric_columns)
    report = {
        "years": [row.asDict() for row in sorted(yearly_metrics.collect())],
        "skipped_years": skipped,
    }
    storage.write_json(spark, f"{backtest_dir}/report.json", report)
    return predictions
