"""Jobs that list, register and roll back model versions.

The registry in the data directory is read-only. Jobs that make changes write to a separate registry in ``registry/``
under the output directory, initialized with the data directory's entries.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendframe.frames import create_small_dataframe
from lendframe.functions.bands import DEFAULT_THRESHOLD
from lendframe.functions.columns import alias_columns
from lendframe.functions.text import parse_json_object
from lendframe.operators import decisions, explanations, forms
from lendframe.operators.ordering import with_row_numbers
from lendframe.session import run_concurrently, new_scratch_dir
from lendframe.sources import training_reports
from lendframe.sources.csv_files import write_csv
from lendframe.sources.registry import UNKNOWN_MODEL_NAME, ModelRegistry
from lendframe.sources.schemas import (
    FORMS,
    MODEL_FEATURES,
    RECORDED_METRICS,
    TRAINING_REPORTS,
)
from lendframe.sources.tables import read_table


def list_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List registry versions in numeric order with summary metadata, flagging the last one as the latest."""
    versions_df = with_row_numbers(
        ModelRegistry(spark, data_dir).versions(),
        "place",
        order=["version_number", "model_version"],
    )
    return versions_df.select(
        "model_version",
        "version_number",
        *alias_columns(
            list_position="int(place)",
            model_name=f"coalesce(model_name, '{UNKNOWN_MODEL_NAME}')",
            auc_roc="coalesce(auc_roc, 0)",
            f1_score="coalesce(f1_score, 0)",
            feature_count="coalesce(feature_count, 0)",
            train_rows="coalesce(dataset_size.train, 0)",
            test_rows="coalesce(dataset_size.test, 0)",
            decision_threshold=f"coalesce(decision_threshold, {DEFAULT_THRESHOLD}D)",
            training_date="date(trained_at)",
            is_latest="place = place_total",
        ),
    )


def model_version_metadata(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    retire: str = "v5",
) -> DataFrame:
    """Register the trained models, retire the given version if it exists, and return metadata for all versions."""
    output_dir = output_dir or new_scratch_dir(spark, "registry")
    register_trained_models(spark, data_dir, output_dir)
    registry = ModelRegistry(spark, f"{output_dir}/registry")
    if not registry.versions().filter(F.col("model_version") == retire).isEmpty():
        registry.retire(retire)
    return _get_version_metadata(registry, registry.versions())


def describe_model_version(
    spark: SparkSession, data_dir: str, *, version: str | None = None
) -> DataFrame:
    """Return metadata for one version (default: latest) in the ``data_dir`` registry, or no rows if it is unknown."""
    registry = ModelRegistry(spark, data_dir)
    versions_df = (
        registry.versions()
        if version is None
        else registry.versions().filter(F.col("model_version") == version)
    )
    return _get_version_metadata(
        registry,
        versions_df.orderBy(F.desc("version_number"), F.desc("model_version")).limit(1),
    )


def activate_model_version(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    version: str | None = None,
    active_from: datetime | None = None,
) -> DataFrame:
    """Activate an older or newer version (default: highest servable) and return metadata for all versions."""
    registry = ModelRegistry(
        spark, f"{output_dir or new_scratch_dir(spark, 'registry')}/registry"
    )
    registry.start_from(ModelRegistry(spark, data_dir))
    registry.activate(
        version or registry.metadata(at=datetime.min).model_version, active_from
    )
    return _get_version_metadata(registry, registry.versions())


def _get_version_metadata(registry: ModelRegistry, versions_df: DataFrame) -> DataFrame:
    active_entry = registry.active_entry()
    return versions_df.select(
        "model_version",
        *alias_columns(
            model_name=f"coalesce(model_name, '{UNKNOWN_MODEL_NAME}')",
            trained_at="trained_at",
            **{
                name: f"coalesce({name}, 0)"
                for name in (*RECORDED_METRICS, "feature_count")
            },
            settings=_parse_hyperparameters(),
            train_rows="coalesce(dataset_size.train, 0)",
            test_rows="coalesce(dataset_size.test, 0)",
            decision_threshold=f"coalesce(decision_threshold, {DEFAULT_THRESHOLD}D)",
            notes="coalesce(notes, '')",
            has_model="has_model IS TRUE",
            is_retired="retired_at IS NOT NULL",
            is_active=F.col("model_version").eqNullSafe(
                active_entry and active_entry.model_version
            ),
            registered_at="convert_timezone('UTC', CAST(registered_at AS timestamp_ntz))",
            software="to_json(software)",
        ),
    )


def _parse_hyperparameters() -> Column:
    """Parse ``hyperparameters`` into numeric or string entries sorted by name; empty unless it is one JSON object."""
    entries = F.expr(
        """
        array_sort(transform(map_entries(from_json(hyperparameters, 'map<string, variant>')), entry -> struct(
            entry.key AS name,
            IF(schema_of_variant(entry.value) RLIKE '^(BIGINT|DECIMAL|DOUBLE)', double(entry.value), NULL) AS number,
            IF(schema_of_variant(entry.value) = 'STRING', string(entry.value), NULL) AS text)))"""
    )
    return F.coalesce(
        F.when(
            parse_json_object("hyperparameters", "name string").isNotNull(), entries
        ),
        F.array(),
    )


def feature_importance_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    registry_dir: str | None = None,
) -> DataFrame:
    """Rank features by importance for every exported model, or for every model in ``registry_dir``.

    Writes one CSV per version to ``feature_importance/``.
    """
    features_df = (
        _read_model_inputs(spark, registry_dir)
        if registry_dir
        else read_table(spark, data_dir, MODEL_FEATURES)
    )
    ranking_df = explanations.rank_feature_importances(features_df)
    path = f"{output_dir or new_scratch_dir(spark, 'importance')}/feature_importance"
    write_csv(
        ranking_df.sortWithinPartitions("model_version", "importance_rank"),
        path,
        "model_version",
    )
    return ranking_df


def _read_model_inputs(spark: SparkSession, registry_dir: str) -> DataFrame:
    registry = ModelRegistry(spark, registry_dir)

    def load_input_rows(version: str) -> list[tuple]:
        indexed_inputs = enumerate(registry.load(version).model.inputs, start=1)
        return [
            (version, index, model_input.feature, model_input.weight)
            for index, model_input in indexed_inputs
        ]

    versions = registry.versions().filter("has_model").select("model_version").collect()
    rows = [
        row
        for inputs in run_concurrently(
            spark, *[partial(load_input_rows, *version) for version in versions]
        )
        for row in inputs
    ]
    return create_small_dataframe(
        spark,
        rows,
        "model_version string, feature_index int, feature string, weight double",
    )


def model_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models of each training run and list the best model's top features, skipping malformed reports."""
    reports_df = training_reports.parse_reports(
        read_table(spark, data_dir, TRAINING_REPORTS)
    )
    return training_reports.comparison_table(reports_df)


def register_trained_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register each model saved by a training run as the next version, and return those versions.

    Registration is idempotent. Skipped models and their skip reasons are written to ``skipped_models/``.
    """
    output_dir = output_dir or new_scratch_dir(spark, "registry")
    registry = ModelRegistry(spark, f"{output_dir}/registry")
    reports_df = training_reports.parse_reports(
        read_table(spark, data_dir, TRAINING_REPORTS)
    )
    entries_df = training_reports.saved_model_entries(reports_df, f"{data_dir}/runs")
    run_concurrently(
        spark,
        lambda: registry.start_from(ModelRegistry(spark, data_dir)).add(
            entries_df, order=["run_id", "turn"]
        ),
        lambda: write_csv(
            training_reports.skipped_models(reports_df), f"{output_dir}/skipped_models"
        ),
    )
    return (
        registry.entries()
        .filter("run_id IS NOT NULL")
        .selectExpr(
            "model_version",
            "run_id",
            "model_name",
            *RECORDED_METRICS,
            "decision_threshold",
            "dataset_size.train AS train_rows",
            "dataset_size.test AS test_rows",
            "report_timestamp",
        )
    )


def rollback_and_rescore(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    version: str | None = None,
) -> DataFrame:
    """Retire a version and compare each valid form's decision under that version and its replacement.

    Defaults to the latest version in the data directory. This default does not depend on the output directory, so
    rerunning the job does not retire another version.
    """
    source_registry = ModelRegistry(spark, data_dir)
    registry = ModelRegistry(
        spark, f"{output_dir or new_scratch_dir(spark, 'registry')}/registry"
    ).start_from(source_registry)
    version = version or source_registry.metadata().model_version
    successor = registry.retire(version)
    retired, active = run_concurrently(
        spark, lambda: registry.load(version), lambda: registry.load(successor)
    )
    return decisions.compare_decisions(
        forms.filter_valid_forms(read_table(spark, data_dir, FORMS)), retired, active
    )
