"""Model registry: a catalog of numbered versions and their artifact locations."""

import platform
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

import lendframe
from lendframe.errors import RegistryError
from lendframe.frames import collect_bounded, create_small_dataframe
from lendframe.functions.bands import DEFAULT_THRESHOLD
from lendframe.functions.columns import nested_literal, alias_columns
from lendframe.models.forest import Node
from lendframe.models.model import Deployment, Model, ModelInput
from lendframe.operators.ordering import with_row_numbers
from lendframe.operators.preprocessing import Preprocessor
from lendframe.session import run_concurrently
from lendframe.sources import artifacts, storage
from lendframe.sources.keyed_table import KeyedTable
from lendframe.sources.schemas import (
    MODEL_FEATURES,
    MODEL_TREES,
    MODEL_VERSIONS,
    Field,
    Table,
    to_ddl,
)
from lendframe.sources.tables import read_table, table_path

# Models are serialized to every scoring task, so enforce size limits at load time.
MAX_MODEL_INPUTS = 10_000
MAX_MODEL_NODES = 1_000_000

CATALOG_FIELDS = (
    *MODEL_VERSIONS.fields,
    Field("location", "string"),
    Field("has_model", "boolean"),
    Field("source", "string"),
    Field("run_id", "bigint"),
    Field("report_timestamp", "string"),
    Field("registered_at", "timestamp"),
    Field("software", "map<string, string>"),
    Field("retired_at", "timestamp"),
    Field("replaced_by", "string"),
)

UNKNOWN_MODEL_NAME = "unknown"
_VERSION_NUMBER = (
    r"try_cast(regexp_extract(model_version, r'\Av([0-9]+)\z', 1) AS bigint)"
)
_IS_SERVABLE = "retired_at IS NULL AND has_model IS NOT FALSE"


class Activation(NamedTuple):
    """A model version and the UTC time at which it starts serving."""

    active_from: datetime
    version: str


def read_exported_model(
    spark: SparkSession,
    export_dir: str,
    version: str,
    intercept: float = 0.0,
    with_trees: bool = True,
) -> Model:
    """Load a model version from the ``model_features`` table and, if it exists, the ``model_trees`` table."""

    def collect_version_rows(
        table: Table, columns: Sequence[str], limit: int
    ) -> list[Row]:
        version_df = (
            read_table(spark, export_dir, table)
            .filter(F.col("model_version") == version)
            .selectExpr(*columns)
        )
        return sorted(
            collect_bounded(version_df, limit, f"rows of {version} in {table.name}")
        )

    with_trees = with_trees and storage.exists(
        spark, table_path(export_dir, MODEL_TREES)
    )
    inputs, nodes = run_concurrently(
        spark,
        lambda: collect_version_rows(
            MODEL_FEATURES, ["feature_index", *ModelInput._fields], MAX_MODEL_INPUTS
        ),
        lambda: (
            collect_version_rows(MODEL_TREES, Node._fields, MAX_MODEL_NODES)
            if with_trees
            else []
        ),
    )
    if not inputs:
        raise RegistryError(f"{export_dir} holds no model of version {version!r}.")
    return Model(
        intercept,
        tuple(ModelInput(*row[1:]) for row in inputs),
        tuple(Node(*row) for row in nodes),
    )


def read_input_names(spark: SparkSession, export_dir: str) -> list[str]:
    """Return the ordered feature names shared by all exported versions."""
    features_df = (
        read_table(spark, export_dir, MODEL_FEATURES)
        .select("feature_index", "feature")
        .distinct()
    )
    return [
        row.feature
        for row in sorted(
            collect_bounded(features_df, MAX_MODEL_INPUTS, "model inputs")
        )
    ]


@dataclass(frozen=True)
class ModelRegistry:
    """A model registry backed by a directory.

    The directory contains a ``catalog/`` written by this class or, before the first write, the exported tables
    ``model_versions``, ``model_features`` and ``model_trees``. Version names are 'v' followed by digits. A version is
    servable if it has a model and is not retired. The active version is the most recently activated servable one,
    falling back to the highest servable one. Models are never deleted.
    """

    spark: SparkSession
    path: str

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.path}/catalog",
            ("model_version",),
            to_ddl(CATALOG_FIELDS),
        )

    def entries(self) -> DataFrame:
        """Return all catalog entries, including those with invalid version names."""
        if self._table.last_commit() or not storage.exists(
            self.spark, table_path(self.path, MODEL_VERSIONS)
        ):
            return self._table.read()
        exported_df = read_table(self.spark, self.path, MODEL_VERSIONS).withColumn(
            "location", F.lit(self.path)
        )
        if storage.exists(self.spark, table_path(self.path, MODEL_FEATURES)):
            first_features_df = read_table(
                self.spark, self.path, MODEL_FEATURES
            ).filter("feature_index = 1")
            exported_df = exported_df.join(first_features_df, "model_version", "left")
            exported_df = exported_df.withColumn(
                "has_model", F.col("feature_index").isNotNull()
            )
        return _align_to_catalog_schema(exported_df)

    def versions(self) -> DataFrame:
        """Return the entries with valid version names, adding ``version_number``."""
        return (
            self.entries()
            .withColumn("version_number", F.expr(_VERSION_NUMBER))
            .filter("version_number IS NOT NULL")
        )

    def active_entry(
        self, model_name: str | None = None, at: datetime | None = None
    ) -> Row | None:
        """Return the active version's entry as of ``at`` (default: now), optionally filtered by model name."""
        candidates_df = self.versions().filter(_IS_SERVABLE)
        at = at or _utc_now()
        if model_name:
            candidates_df = candidates_df.filter(F.col("model_name") == model_name)
        return self._preferred(candidates_df, at)

    def metadata(
        self,
        version: str | None = None,
        model_name: str | None = None,
        at: datetime | None = None,
    ) -> Row:
        """Return the entry for the given version, even if it is retired. Defaults to ``active_entry``."""
        if version:
            entry = self.versions().filter(F.col("model_version") == version).first()
        else:
            entry = self.active_entry(model_name, at)
        if entry is None:
            description = (
                f"version {version!r}"
                if version
                else f"active {model_name or 'model'} version"
            )
            raise RegistryError(f"The registry at {self.path} has no {description}.")
        return entry

    def load(
        self, version: str | None = None, model_name: str | None = None
    ) -> Deployment:
        """Load the model and decision threshold for the version resolved by ``metadata``."""
        entry = self.metadata(version, model_name)
        if artifacts.has_model(self.spark, entry.location):
            model = artifacts.load_model(self.spark, entry.location)
            preprocessor = artifacts.load_preprocessor(self.spark, entry.location)
        elif storage.exists(self.spark, table_path(entry.location, MODEL_FEATURES)):
            model = read_exported_model(
                self.spark, entry.location, entry.model_version, entry.intercept
            )
            preprocessor = None
        else:
            raise RegistryError(
                f"The model of version {entry.model_version} is missing from {entry.location}."
            )
        return Deployment(
            version=entry.model_version,
            name=UNKNOWN_MODEL_NAME if entry.model_name is None else entry.model_name,
            threshold=(
                DEFAULT_THRESHOLD
                if entry.decision_threshold is None
                else entry.decision_threshold
            ),
            model=model,
            preprocessor=preprocessor,
        )

    def start_from(self, source_registry: "ModelRegistry") -> "ModelRegistry":
        """Initialize the catalog from another registry without copying its artifacts. No-op if already initialized."""
        self._table.upsert(source_registry.entries(), number=0)
        return self

    def add(self, entries_df: DataFrame, order: Sequence[str]) -> None:
        """Register entries as the next versions, sorted by ``order`` and skipping any already registered ``source``."""
        max_version = (
            self.versions().select(F.expr("coalesce(max(version_number), 0)")).scalar()
        )
        new_entries_df = with_row_numbers(
            entries_df.join(self.entries(), "source", "left_anti"), "place", order=order
        )
        software_versions = {
            "python": platform.python_version(),
            "spark": self.spark.version,
            "numpy": np.__version__,
            "lendframe": lendframe.__version__,
        }
        registration_cols = alias_columns(
            model_version=F.concat(F.lit("v"), max_version + F.col("place")),
            registered_at=F.current_timestamp(),
            software=nested_literal(software_versions, "map<string, string>"),
        )
        self._upsert(new_entries_df.select("*", *registration_cols))

    def save(
        self, model: Model, preprocessor: Preprocessor, source: str, **metadata: Any
    ) -> str:
        """Save a model, its preprocessor and catalog metadata as the next version, and return the version name.

        ``source`` identifies what produced the model. Saving the same source again returns its existing version.
        """
        location = f"{self.path}/models/{uuid.uuid4().hex}"
        artifacts.save_model(self.spark, location, model, preprocessor)
        values = {
            "source": source,
            "location": location,
            "intercept": model.intercept,
            **metadata,
        }
        values |= {"has_model": True, "feature_count": len(model.inputs)}
        types = {field.name: field.type for field in CATALOG_FIELDS}
        entry_df = create_small_dataframe(
            self.spark,
            [list(values.values())],
            ", ".join(f"{name} {types[name]}" for name in values),
        )
        self.add(entry_df, order=["source"])
        return self.entries().filter(F.col("source") == source).first().model_version

    def activations(self) -> list[Activation]:
        """Return all activations sorted by ``active_from``, with ties in creation order."""
        activations_dir = f"{self.path}/activations"
        names = [
            name
            for name in storage.list_names(self.spark, activations_dir)
            if name.endswith(".json")
        ]
        records = [
            storage.read_json(self.spark, f"{activations_dir}/{name}", "an activation")
            for name in names
        ]
        history = [
            Activation(datetime.fromisoformat(record["active_from"]), record["version"])
            for record in records
        ]
        return sorted(history, key=lambda activation: activation.active_from)

    def activate(self, version: str, active_from: datetime | None = None) -> None:
        """Activate a version from ``active_from`` (default: now) until the next activation, restoring it if retired.

        Raises ``RegistryError`` without modifying the registry if the version is unknown or has no model. Repeating
        an identical activation is a no-op.
        """
        entry = self.versions().filter(F.col("model_version") == version).first()
        history = self.activations()
        if entry is None or entry.has_model is False:
            raise RegistryError(
                f"Cannot activate {version!r}: {'it has no model' if entry else 'no such version'}."
            )
        if (activation := Activation(active_from or _utc_now(), version)) in history:
            return
        if entry.retired_at is not None:
            self._upsert(
                self.entries()
                .filter(F.col("model_version") == version)
                .drop("retired_at", "replaced_by")
            )
        record = {"active_from": activation.active_from.isoformat(), "version": version}
        storage.write_marker(
            self.spark, f"{self.path}/activations/{len(history):010d}.json", record
        )

    def retire(self, version: str) -> str:
        """Retire a version and return the active version that replaced it. This operation is idempotent."""
        entry = self.metadata(version)
        if entry.retired_at is not None:
            return entry.replaced_by
        candidates_df = (
            self.versions()
            .filter(_IS_SERVABLE)
            .filter(F.col("model_version") != version)
        )
        successor = self._preferred(candidates_df, _utc_now())
        if successor is None:
            raise RegistryError(
                f"Cannot retire {version}: there is no other version to fall back to."
            )
        retirement_cols = {
            "retired_at": F.current_timestamp(),
            "replaced_by": F.lit(successor.model_version),
        }
        self._upsert(
            self.entries()
            .filter(F.col("model_version") == version)
            .withColumns(retirement_cols)
        )
        return successor.model_version

    def _preferred(self, candidates_df: DataFrame, at: datetime) -> Row | None:
        recent_versions = [
            version
            for active_from, version in reversed(self.activations())
            if active_from <= at
        ]
        recency_rank = F.nullif(
            F.array_position(
                nested_literal(recent_versions, "array<string>"), F.col("model_version")
            ),
            F.lit(0),
        )
        return candidates_df.orderBy(
            recency_rank.asc_nulls_last(),
            F.desc("version_number"),
            F.desc("model_version"),
        ).first()

    def _upsert(self, entries_df: DataFrame) -> None:
        if not self._table.last_commit() and storage.exists(
            self.spark, table_path(self.path, MODEL_VERSIONS)
        ):
            self.start_from(self)
        self._table.upsert(_align_to_catalog_schema(entries_df))


def _align_to_catalog_schema(df: DataFrame) -> DataFrame:
    """Cast the DataFrame to the catalog schema, filling missing columns with null."""
    values = {
        field: field.name if field.name in df.columns else "NULL"
        for field in CATALOG_FIELDS
    }
    return df.selectExpr(
        *[
            f"CAST({value} AS {field.type}) AS {field.name}"
            for field, value in values.items()
        ]
    )


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)
