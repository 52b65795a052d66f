"""Streaming jobs that score requests and monitor logged scores."""

from collections.abc import Sequence
from datetime import datetime
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendframe.errors import RegistryError
from lendframe.functions.bands import FIXED_RISK_BANDS
from lendframe.functions.columns import alias_columns
from lendframe.operators import decisions, rules
from lendframe.session import run_concurrently, new_scratch_dir
from lendframe.sources import storage
from lendframe.sources.keyed_table import KeyedTable
from lendframe.sources.registry import ModelRegistry
from lendframe.sources.requests import parse_requests
from lendframe.sources.schemas import REQUESTS, SCORES
from lendframe.sources.tables import read_stream
from lendframe.streaming import runner

_RESPONSE_DDL = (
    "request_id bigint, received_at timestamp_ntz, status string, model_version string, probability double, "
    "risk_category string, emi double"
)
_POINT_IN_TIME_RESPONSE_DDL = (
    "request_id bigint, received_at timestamp_ntz, status string, model_version string, threshold double, "
    "probability double, risk_category string"
)
_RISK_MIX_DDL = (
    "model_version string, score_date date, scores bigint, unusable bigint, low_risk bigint, medium_risk bigint, "
    "high_risk bigint, probability_sum double"
)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    registry_dir: str | None = None,
    version: str | None = None,
    trigger_seconds: int | None = None,
) -> DataFrame:
    """Deduplicate and score JSON requests with ``version``, or the model version active at stream startup.

    Appends the responses to ``request_answers/table/``. Rejected requests are quarantined with their payloads and
    rejection reasons under ``request_answers/checked/``.
    """
    deployment = ModelRegistry(spark, registry_dir or data_dir).load(version)
    job_dir = f"{output_dir or new_scratch_dir(spark, 'stream')}/request_answers"

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = runner.append_batch(
            f"{job_dir}/checked", parse_requests(batch_df), batch_id, "verdict"
        )
        scored_df = decisions.decide(
            rules.filter_passed(validated_df), deployment
        ).selectExpr(
            "request_id",
            "received_at",
            "'scored' AS status",
            "model_version",
            "probability",
            "risk_category",
            "emi_amount AS emi",
        )
        rejected_df = rules.filter_quarantined(validated_df).selectExpr(
            "request_id", "received_at", "'rejected' AS status"
        )
        runner.append_batch(
            f"{job_dir}/table",
            scored_df.unionByName(rejected_df, allowMissingColumns=True),
            batch_id,
        )

    runner.run_stream(
        runner.deduplicate_stream(read_stream(spark, data_dir, REQUESTS), "request_id"),
        score_batch,
        output_mode="append",
        checkpoint=f"{job_dir}/checkpoint",
        trigger_seconds=trigger_seconds,
    )
    return runner.read_appended(spark, f"{job_dir}/table", _RESPONSE_DDL)


def serve_through_rollbacks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    activations: Sequence[str] = (
        "v7@2025-10-21",
        "v6@2025-11-01",
        "v10@2025-11-15",
        "v12@2025-12-01",
    ),
    version: str | None = None,
    trigger_seconds: int | None = None,
) -> DataFrame:
    """Score each JSON request once with the model version active at its ``received_at``, however late it arrives.

    ``activations``, formatted as VERSION@TIME, are first recorded in ``registry/``; rejected ones are written with
    their reasons to ``refused_activations.json``. The activation history is reloaded for every batch unless
    ``version`` overrides it. Responses and quarantined requests are written to ``served_requests/``.
    """
    output_dir = output_dir or new_scratch_dir(spark, "stream")
    registry = ModelRegistry(spark, f"{output_dir}/registry").start_from(
        ModelRegistry(spark, data_dir)
    )
    activation_errors = {}
    for activation in activations:
        model_version, _, timestamp = activation.rpartition("@")
        try:
            registry.activate(model_version, datetime.fromisoformat(timestamp))
        except RegistryError as error:
            activation_errors[activation] = str(error)
    storage.write_json(
        spark, f"{output_dir}/refused_activations.json", activation_errors
    )

    job_dir = f"{output_dir}/served_requests"
    load_deployment = cache(registry.load)
    initial_version = registry.metadata(version, at=datetime.min).model_version

    def build_responses(validated_df: DataFrame, model_version: str) -> DataFrame:
        scored_df = decisions.decide(
            rules.filter_passed(validated_df), load_deployment(model_version)
        ).withColumn("status", F.lit("scored"))
        rejection_fields = {
            "status": "rejected",
            "model_version": model_version,
            "threshold": load_deployment(model_version).threshold,
        }
        rejected_df = rules.filter_quarantined(validated_df).withColumns(
            {column: F.lit(value) for column, value in rejection_fields.items()}
        )
        responses_df = scored_df.unionByName(rejected_df, allowMissingColumns=True)
        return responses_df.select(
            "request_id",
            "received_at",
            *rejection_fields,
            "probability",
            "risk_category",
        )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = runner.append_batch(
            f"{job_dir}/checked", parse_requests(batch_df), batch_id, "verdict"
        )
        active_version, model_versions = F.lit(initial_version), {initial_version}
        for active_from, model_version in [] if version else registry.activations():
            active_version = F.when(
                F.expr(f"received_at >= TIMESTAMP_NTZ '{active_from}'"), model_version
            ).otherwise(active_version)
            model_versions.add(model_version)
        response_dfs = run_concurrently(
            spark,
            *[
                partial(
                    build_responses,
                    validated_df.filter(active_version == model_version),
                    model_version,
                )
                for model_version in model_versions
            ],
        )
        runner.append_batch(
            f"{job_dir}/table", reduce(DataFrame.union, response_dfs), batch_id
        )

    runner.run_stream(
        runner.deduplicate_stream(read_stream(spark, data_dir, REQUESTS), "request_id"),
        score_batch,
        output_mode="append",
        checkpoint=f"{job_dir}/checkpoint",
        trigger_seconds=trigger_seconds,
    )
    return runner.read_appended(spark, f"{job_dir}/table", _POINT_IN_TIME_RESPONSE_DDL)


def stream_daily_risk_mix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    trigger_seconds: int | None = None,
) -> DataFrame:
    """Maintain daily volume, mean score and risk category counts per model version in ``daily_risk_mix/``.

    A late-arriving score updates the totals for its ``scored_at`` date.
    """
    valid_probability = F.expr("IF(probability BETWEEN 0 AND 1, probability, NULL)")
    category_indicators = {
        label.lower()
        .replace(" ", "_"): FIXED_RISK_BANDS.label(valid_probability)
        .eqNullSafe(label)
        .cast("bigint")
        for label in FIXED_RISK_BANDS.labels
    }
    increment_columns = alias_columns(
        model_version="model_version",
        score_date="date(scored_at)",
        scores="1L",
        unusable=valid_probability.isNull().cast("bigint"),
        **category_indicators,
        probability_sum=valid_probability,
    )
    job_dir = f"{output_dir or new_scratch_dir(spark, 'stream')}/daily_risk_mix"
    table = KeyedTable(
        spark, f"{job_dir}/table", ("model_version", "score_date"), _RISK_MIX_DDL
    )
    runner.run_stream(
        runner.deduplicate_stream(
            read_stream(spark, data_dir, SCORES).drop("loan_id"), "score_id"
        ).select(*increment_columns),
        partial(runner.add_batch_to_totals, table),
        output_mode="append",
        checkpoint=f"{job_dir}/checkpoint",
        trigger_seconds=trigger_seconds,
    )
    mean_probability = F.expr("try_divide(probability_sum, scores - unusable)")
    return (
        table.read()
        .withColumn("mean_probability", mean_probability)
        .drop("probability_sum")
    )
