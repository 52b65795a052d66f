"""Score applications, assign risk categories and build the responses sent to applicants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendframe.functions.bands import (
    FIXED_RISK_BANDS,
    risk_guidance,
    build_threshold_risk_bands,
)
from lendframe.functions.columns import alias_columns
from lendframe.models.model import Deployment
from lendframe.operators.explanations import get_top_reasons
from lendframe.operators.forms import with_model_inputs, with_trained_inputs

MAX_API_REASONS = 5
MAX_FORM_REASONS = 10


def with_decision(
    rows: DataFrame, deployment: Deployment, features: str = "features"
) -> DataFrame:
    """Add ``model_version``, ``probability``, ``threshold`` and the ``risk_category`` relative to that threshold."""
    scored = rows.withColumns(
        {
            "model_version": F.lit(deployment.version),
            "probability": deployment.model.probability(features),
            "threshold": F.lit(deployment.threshold),
        }
    )
    return scored.withColumn(
        "risk_category",
        build_threshold_risk_bands(deployment.threshold).label("probability"),
    )


def with_deployment_inputs(
    applications: DataFrame, deployment: Deployment
) -> DataFrame:
    """Add ``emi_amount`` and the ``features`` the deployed model expects, derived from the 15 application fields."""
    if deployment.preprocessor:
        return with_trained_inputs(applications, deployment.preprocessor)
    return with_model_inputs(applications, deployment.model.input_names)


def decide(applications: DataFrame, deployment: Deployment) -> DataFrame:
    """Add the model's inputs and its decision to valid applications."""
    return with_decision(with_deployment_inputs(applications, deployment), deployment)


def build_api_responses(requests: DataFrame, deployment: Deployment) -> DataFrame:
    """Build the response to each accepted request: probability, decision, installment and top reasons."""
    reasons = get_top_reasons(requests.sparkSession, deployment.model, MAX_API_REASONS)
    decisions = decide(requests, deployment).withColumn("reasons", reasons)
    return decisions.select(
        "request_id",
        *alias_columns(
            status="'scored'",
            model_version="model_version",
            model_name=F.lit(deployment.name),
            probability="round(100 * probability, 2)",
            probability_raw="round(probability, 6)",
            threshold="threshold",
            risk_category="risk_category",
            **risk_guidance("risk_category"),
            emi="emi_amount",
            top_features="""
                transform(reasons, r -> struct(r.display_name AS feature, r.impact_pct AS impact, r.direction))
            """,
        ),
    )


def build_form_responses(forms: DataFrame, deployment: Deployment) -> DataFrame:
    """Build the response to each valid web form. Forms use fixed risk bands, regardless of the model's threshold."""
    category = FIXED_RISK_BANDS.label("probability")
    reasons = get_top_reasons(forms.sparkSession, deployment.model, MAX_FORM_REASONS)
    return decide(forms, deployment).select(
        "form_id",
        "model_version",
        *alias_columns(
            probability="round(100 * probability, 2)",
            probability_raw="probability",
            risk_category=category,
            **risk_guidance(category),
            emi="emi_amount",
            top_features=reasons["feature"],
        ),
    )


def compare_decisions(
    forms: DataFrame, retired: Deployment, active: Deployment
) -> DataFrame:
    """Compare each valid form's probability and risk category between the retired and active model versions."""
    retired_decisions = decide(forms, retired).withColumnsRenamed(
        {
            "model_version": "retired_version",
            "probability": "old_probability",
            "risk_category": "old_category",
        }
    )
    same_inputs = (retired.model.input_names, retired.preprocessor) == (
        active.model.input_names,
        active.preprocessor,
    )
    return (with_decision if same_inputs else decide)(
        retired_decisions, active
    ).selectExpr(
        "form_id",
        "retired_version",
        "model_version AS active_version",
        "old_probability",
        "probability AS new_probability",
        "old_category",
        "risk_category AS new_category",
        "old_category != risk_category AS changed",
    )
