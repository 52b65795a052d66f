"""End-to-end pipeline from the raw lending tables to decisions. Completed stages are skipped on restart."""

import json
from dataclasses import asdict, dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from lendframe.frames import publish
from lendframe.models.logistic import LogisticSetting, fit_logistic
from lendframe.models.training_set import training_set
from lendframe.operators import decisions, metrics, thresholds
from lendframe.operators.splitting import IS_TEST, IS_TRAIN
from lendframe.plans.features import (
    build_application_features,
    read_application_features,
)
from lendframe.plans.preparation import prepare_model_matrix, read_model_matrix
from lendframe.session import run_concurrently, new_scratch_dir
from lendframe.sources import artifacts, storage
from lendframe.sources.registry import ModelRegistry
from lendframe.sources.schemas import RECORDED_METRICS

LOGISTIC_HYPERPARAMS = LogisticSetting("l1", 0.1)


@dataclass(frozen=True)
class _PipelineStages:
    """The pipeline stages. Data passes between stages only through the output directory."""

    spark: SparkSession
    data_dir: str
    folder: str

    def run(self) -> None:
        for stage in (
            self.features,
            self.matrix,
            self.model,
            self.threshold,
            self.registration,
            self.decisions,
        ):
            marker_path = f"{self.folder}/finished_stages/{stage.__name__}.json"
            if not storage.exists(self.spark, marker_path):
                stage()
                storage.write_marker(
                    self.spark,
                    marker_path,
                    {"finished_at": datetime.now(timezone.utc).isoformat()},
                )

    def features(self) -> None:
        build_application_features(self.spark, self.data_dir, self.folder)

    def matrix(self) -> None:
        prepare_model_matrix(
            self.spark, self.data_dir, self.folder, features_dir=self.folder
        )

    def model(self) -> None:
        matrix_df, preprocessor = read_model_matrix(self.spark, self.folder)
        with training_set(
            matrix_df.filter(IS_TRAIN), preprocessor.positions
        ) as train_set:
            artifacts.save_model(
                self.spark,
                f"{self.folder}/logistic",
                fit_logistic(train_set, LOGISTIC_HYPERPARAMS),
                preprocessor,
            )

    def threshold(self) -> None:
        probability = artifacts.load_model(
            self.spark, f"{self.folder}/logistic"
        ).probability("unscaled")
        test_df = read_model_matrix(self.spark, self.folder)[0].filter(IS_TEST)
        scores_df = publish(
            test_df.select("is_default", probability.alias("probability")),
            f"{self.folder}/test_scores",
        )
        report, test_metrics = run_concurrently(
            self.spark,
            lambda: thresholds.threshold_report(scores_df),
            lambda: metrics.evaluate(scores_df, []).first(),
        )
        document = report | {"test_metrics": test_metrics.asDict()}
        storage.write_json(self.spark, f"{self.folder}/threshold_report.json", document)

    def registration(self) -> None:
        threshold_report = storage.read_json(
            self.spark, f"{self.folder}/threshold_report.json", "the threshold report"
        )
        matrix_report = storage.read_json(
            self.spark, f"{self.folder}/preprocessing_report.json", "the matrix report"
        )
        ModelRegistry(self.spark, f"{self.folder}/registry").save(
            artifacts.load_model(self.spark, f"{self.folder}/logistic"),
            artifacts.load_preprocessor(self.spark, f"{self.folder}/logistic"),
            source="raw_tables_to_decisions",
            model_name="logistic",
            trained_at=datetime.now(timezone.utc).replace(tzinfo=None),
            hyperparameters=json.dumps(asdict(LOGISTIC_HYPERPARAMS)),
            dataset_size={
                split: stats["rows"] for split, stats in matrix_report["splits"].items()
            },
            decision_threshold=threshold_report["optimal_threshold"]["threshold"],
            **{
                metric: threshold_report["test_metrics"][metric]
                for metric in RECORDED_METRICS
            },
        )

    def decisions(self) -> None:
        deployment = ModelRegistry(self.spark, f"{self.folder}/registry").load()
        train_df = read_model_matrix(self.spark, self.folder)[0].filter(IS_TRAIN)
        unseen_df = read_application_features(self.spark, self.folder).join(
            train_df, "loan_id", "left_anti"
        )
        inputs_df = deployment.preprocessor.transform(unseen_df)
        decisions_df = decisions.with_decision(
            inputs_df, deployment, "unscaled"
        ).selectExpr(
            "loan_id",
            "IF(is_default IS NULL, 'unlabelled', 'test') AS population",
            "is_default",
            "model_version",
            "probability",
            "threshold",
            "risk_category",
        )
        publish(decisions_df, f"{self.folder}/decisions")


def raw_tables_to_decisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build features, train a logistic model, tune its threshold, register it, and return decisions for unseen loans.

    Decisions use the model version reloaded from the registry, so they match serving behaviour. When rerun with the
    same output directory, the job resumes after the last completed stage.
    """
    output_dir = output_dir or new_scratch_dir(spark, "chain")
    _PipelineStages(spark, data_dir, output_dir).run()
    return spark.read.parquet(f"{output_dir}/decisions")
