"""Jobs that explain the predictions of models trained by this package, on loans outside the training set."""

import json
from dataclasses import asdict, replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendframe.errors import RegistryError
from lendframe.frames import materialize, publish, spread
from lendframe.functions.columns import alias_columns
from lendframe.models.boosting import fit_boosted
from lendframe.models.logistic import fit_logistic
from lendframe.models.model import Deployment
from lendframe.models.training_set import training_set
from lendframe.operators import explanations
from lendframe.operators.decisions import MAX_FORM_REASONS
from lendframe.operators.feature_tables import APPLICATION_FEATURES
from lendframe.operators.preprocessing import Preprocessor
from lendframe.operators.splitting import IS_TRAIN, with_split
from lendframe.plans import end_to_end
from lendframe.plans.features import application_features
from lendframe.plans.training import BALANCED_TREES
from lendframe.session import run_concurrently, new_scratch_dir
from lendframe.sources import artifacts
from lendframe.sources.registry import ModelRegistry


def explain_trained_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    trees: int = BALANCED_TREES.trees,
    learning_rate: float = BALANCED_TREES.learning_rate,
) -> DataFrame:
    """Train a logistic model and balanced boosted trees, register both in ``registry/``, then reload and explain them.

    For each of the two versions, returns and writes the same outputs as ``explain_registered_model``.
    """
    output_dir = output_dir or new_scratch_dir(spark, "explanations")
    registry = ModelRegistry(spark, f"{output_dir}/registry")
    loans = _split_loans(spark, data_dir)
    preprocessor = Preprocessor.fit(loans.filter(IS_TRAIN), APPLICATION_FEATURES)
    logistic_params = end_to_end.LOGISTIC_HYPERPARAMS
    boosting_params = replace(BALANCED_TREES, trees=trees, learning_rate=learning_rate)
    with training_set(
        preprocessor.transform(loans.filter(IS_TRAIN)), preprocessor.positions
    ) as train_set:
        models = run_concurrently(
            spark,
            partial(fit_logistic, train_set, logistic_params),
            partial(fit_boosted, train_set, boosting_params),
        )

    metadata = {
        "trained_at": datetime.now(timezone.utc).replace(tzinfo=None),
        "dataset_size": {"train": train_set.size},
    }
    versions = []
    for name, params, model in zip(
        ("logistic", "leafwise_boost"),
        (logistic_params, boosting_params),
        models,
        strict=True,
    ):
        params_json = json.dumps(asdict(params))
        source = f"explain_trained_models {params_json}"
        versions.append(
            registry.save(
                model,
                preprocessor,
                source,
                model_name=name,
                hyperparameters=params_json,
                **metadata,
            )
        )
    logistic_df, boosted_df = run_concurrently(
        spark,
        *[
            partial(_explain, loans, registry.load(version), output_dir)
            for version in versions
        ],
    )
    return logistic_df.union(boosted_df)


def explain_registered_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    registry_dir: str | None = None,
    version: str | None = None,
) -> DataFrame:
    """Decompose a model version's log-odds into exact per-feature contributions for each test or unlabelled loan.

    Uses the active version by default and does not refit it. Writes per-loan ``reasons/``, ``importance_fallback/``
    (which does not require the trees) and ``feature_importance.csv`` under ``explanations/VERSION/``.
    """
    deployment = ModelRegistry(spark, registry_dir or data_dir).load(version)
    if deployment.preprocessor is None:
        raise RegistryError(
            f"Version {deployment.version} has no preprocessing, so it can explain only forms."
        )
    return _explain(
        _split_loans(spark, data_dir),
        deployment,
        output_dir or new_scratch_dir(spark, "explanations"),
    )


def _split_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_split(
        materialize(spread(application_features(spark, data_dir)), "features")
    )


def _explain(loans: DataFrame, deployment: Deployment, output_dir: str) -> DataFrame:
    spark = loans.sparkSession
    model = deployment.model
    version_dir = f"{output_dir}/explanations/{deployment.version}"
    unseen_df = deployment.preprocessor.transform(
        loans.filter(f"({IS_TRAIN}) IS NOT TRUE")
    )
    explanation_cols = alias_columns(
        features="unscaled",
        probability=model.probability("unscaled"),
        contributions=explanations.compute_contributions(model, "unscaled"),
        reasons=explanations.get_top_reasons(
            spark, model, MAX_FORM_REASONS, "unscaled"
        ),
    )
    explained_df = materialize(
        unseen_df.select("loan_id", "is_default", *explanation_cols), "explained"
    )
    publish(
        explained_df.select("loan_id", F.inline("reasons")), f"{version_dir}/reasons"
    )
    publish(
        explanations.explode_top_importances(
            explained_df, "loan_id", model, MAX_FORM_REASONS
        ),
        f"{version_dir}/importance_fallback",
    )
    artifacts.save_importances(spark, version_dir, model)
    return explained_df.select(
        F.lit(deployment.version).alias("model_version"),
        "loan_id",
        "is_default",
        "probability",
        F.lit(model.base_log_odds).alias("base_log_odds"),
        "contributions",
        F.col("reasons.feature").alias("top_features"),
    )
