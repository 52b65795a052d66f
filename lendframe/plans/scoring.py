"""Jobs that validate, score, explain and price applications.

Models are loaded from the exports in ``data_dir``, or from the model registry if ``registry_dir`` is given.
"""

from pyspark.sql import DataFrame, SparkSession

from lendframe.frames import publish
from lendframe.functions.columns import alias_columns
from lendframe.models.model import Model
from lendframe.operators import decisions, explanations, forms, rules, scorecards
from lendframe.operators.decisions import MAX_FORM_REASONS
from lendframe.session import run_concurrently, new_scratch_dir
from lendframe.sources.registry import (
    ModelRegistry,
    read_exported_model,
    read_input_names,
)
from lendframe.sources.requests import parse_requests
from lendframe.sources.schemas import FORMS, REQUESTS
from lendframe.sources.tables import read_table

# Written with every response for the front end, but dropped from the DataFrames that jobs return for analysis.
DISPLAY_COLUMNS = ("risk_color", "description")


def _load_valid_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return forms.filter_valid_forms(read_table(spark, data_dir, FORMS))


def _load_form_inputs(
    spark: SparkSession,
    data_dir: str,
    registry_dir: str | None,
    version: str,
    with_trees: bool,
) -> tuple[DataFrame, Model]:
    """Load a registered or exported model version and return the valid forms with its inputs, along with the model."""
    if registry_dir:
        deployment = ModelRegistry(spark, registry_dir).load(version)
        return (
            decisions.with_deployment_inputs(
                _load_valid_forms(spark, data_dir), deployment
            ),
            deployment.model,
        )
    model = read_exported_model(spark, data_dir, version, with_trees=with_trees)
    return (
        forms.with_model_inputs(_load_valid_forms(spark, data_dir), model.input_names),
        model,
    )


def _validate_and_publish_forms(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    validated_df = forms.validate_forms(read_table(spark, data_dir, FORMS))
    return publish(validated_df, f"{output_dir}/checked/{FORMS.name}", "verdict")


def _validate_and_publish_requests(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    validated_df = parse_requests(read_table(spark, data_dir, REQUESTS).distinct())
    return publish(validated_df, f"{output_dir}/checked/{REQUESTS.name}", "verdict")


def form_validation_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every field validation error that prevents a web form from being scored.

    Writes the forms to ``checked/``, partitioned into valid and quarantined records.
    """
    validated_df = _validate_and_publish_forms(
        spark, data_dir, output_dir or new_scratch_dir(spark, "forms")
    )
    return rules.filter_quarantined(validated_df).selectExpr(
        "form_id", "inline(errors)", "size(errors) AS form_errors"
    )


def parse_api_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and parse JSON requests, returning a typed application or a rejection reason for each.

    Writes the requests with their payloads to ``checked/``, partitioned into accepted and quarantined records.
    """
    validated_df = _validate_and_publish_requests(
        spark, data_dir, output_dir or new_scratch_dir(spark, "requests")
    )
    return validated_df.drop("received_at", "payload", "verdict")


def form_affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the installment, affordability ratios and estimated account features for each valid form."""
    forms_with_emi_df = _load_valid_forms(spark, data_dir).withColumn(
        "emi_amount", forms.monthly_installment()
    )
    return forms_with_emi_df.select(
        "form_id", "emi_amount", *alias_columns(**forms.affordability_inputs())
    )


def form_bucket_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid form's flags and its age, education, score, utilization, term and rate bucket codes."""
    return _load_valid_forms(spark, data_dir).select(
        "form_id", *alias_columns(**forms.band_inputs())
    )


def form_feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each valid form's feature vector in the order the registered models expect."""
    inputs_df = forms.with_model_inputs(
        _load_valid_forms(spark, data_dir), read_input_names(spark, data_dir)
    )
    return inputs_df.select("form_id", "features")


def risk_based_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the offered rate and installment for each valid form, and flag offers above the requested rate."""
    return scorecards.compute_risk_based_prices(_load_valid_forms(spark, data_dir))


def score_application_forms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    registry_dir: str | None = None,
) -> DataFrame:
    """Score valid web forms with the latest logistic model, returning the decision, installment and top ten reasons.

    Writes ``scored_forms/``; invalid forms are quarantined under ``checked/`` with their field errors.
    """
    output_dir = output_dir or new_scratch_dir(spark, "forms")
    deployment, validated_df = run_concurrently(
        spark,
        lambda: ModelRegistry(spark, registry_dir or data_dir).load(
            model_name="logistic"
        ),
        lambda: _validate_and_publish_forms(spark, data_dir, output_dir),
    )
    responses_df = publish(
        decisions.build_form_responses(rules.filter_passed(validated_df), deployment),
        f"{output_dir}/scored_forms",
    )
    return responses_df.drop(*DISPLAY_COLUMNS)


def score_api_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    registry_dir: str | None = None,
    version: str | None = None,
) -> DataFrame:
    """Deduplicate and score JSON requests with the given model version, defaulting to the active one.

    Writes ``responses/``; rejected requests are quarantined under ``checked/`` with their payloads and reasons.
    """
    output_dir = output_dir or new_scratch_dir(spark, "requests")
    deployment, validated_df = run_concurrently(
        spark,
        lambda: ModelRegistry(spark, registry_dir or data_dir).load(version),
        lambda: _validate_and_publish_requests(spark, data_dir, output_dir),
    )
    responses_df = publish(
        decisions.build_api_responses(rules.filter_passed(validated_df), deployment),
        f"{output_dir}/responses",
    )
    rejected_df = rules.filter_quarantined(validated_df).selectExpr(
        "request_id", "'rejected' AS status"
    )
    return responses_df.drop(*DISPLAY_COLUMNS).unionByName(
        rejected_df, allowMissingColumns=True
    )


def linear_explanations(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    version: str = "v11",
) -> DataFrame:
    """Return the ten largest contributions to each valid form's logistic score, relative to the average loan."""
    inputs_df, model = _load_form_inputs(
        spark, data_dir, registry_dir, version, with_trees=False
    )
    return explanations.explode_top_reasons(
        inputs_df, "form_id", model, MAX_FORM_REASONS
    )


def tree_explanations(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    version: str = "v12",
) -> DataFrame:
    """Return the ten largest exact Shapley contributions to each valid form's boosted-tree score."""
    inputs_df, model = _load_form_inputs(
        spark, data_dir, registry_dir, version, with_trees=True
    )
    return explanations.explode_top_reasons(
        inputs_df, "form_id", model, MAX_FORM_REASONS
    )


def importance_explanations(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    version: str = "v12",
) -> DataFrame:
    """Return each valid form's values for the model's ten most important features. This fallback needs no trees."""
    inputs_df, model = _load_form_inputs(
        spark, data_dir, registry_dir, version, with_trees=False
    )
    return explanations.explode_top_importances(
        inputs_df, "form_id", model, MAX_FORM_REASONS
    )


def decline_reasons(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    version: str = "v11",
) -> DataFrame:
    """Summarize how often each feature is the main decline reason per loan type, for auditing."""
    deployment = ModelRegistry(spark, registry_dir or data_dir).load(version)
    inputs_df = decisions.with_deployment_inputs(
        _load_valid_forms(spark, data_dir), deployment
    )
    return explanations.summarize_decline_reasons(inputs_df, deployment.model)
