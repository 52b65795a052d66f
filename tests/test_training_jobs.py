"""Tests for the holdout performance and output artifacts of the training jobs."""

import csv

import numpy as np
import pytest

from lendframe.errors import RegistryError
from lendframe.operators.feature_tables import compute_application_features
from lendframe.operators.point_in_time import compute_point_in_time_features
from lendframe.plans import (
    end_to_end,
    explaining,
    monitoring,
    scoring,
    versions,
)
from lendframe.sources.registry import ModelRegistry
from lendframe.sources.schemas import CUSTOMERS, FORMS, LOANS, CREDIT_PULLS
from tests.support import make_df, pairwise_auc, read_json_file, collect_records

MIN_AUC = 0.70


def compute_auc(rows, probability_col="probability"):
    assert all(0 <= row[probability_col] <= 1 for row in rows)
    return pairwise_auc(
        [row["is_default"] for row in rows], [row[probability_col] for row in rows]
    )


def compute_model_auc(model, loans_df):
    return compute_auc(
        collect_records(
            loans_df.select(
                "is_default", model.probability("unscaled").alias("probability")
            )
        )
    )


def test_feature_contributions_of_reloaded_models_sum_to_scores(
    spark, training_dir, data_dir, tmp_path
):
    rows = collect_records(
        explaining.explain_trained_models(
            spark, training_dir, str(tmp_path), trees=8, learning_rate=0.3
        )
    )
    for version in ("v1", "v2"):
        version_rows = [row for row in rows if row["model_version"] == version]
        log_odds = np.array(
            [row["base_log_odds"] + sum(row["contributions"]) for row in version_rows]
        )
        assert 1 / (1 + np.exp(-log_odds)) == pytest.approx(
            [row["probability"] for row in version_rows], abs=1e-9
        )
        assert (
            compute_auc([row for row in version_rows if row["is_default"] is not None])
            > MIN_AUC
        )
        reasons_df = spark.read.parquet(f"{tmp_path}/explanations/{version}/reasons")
        assert reasons_df.count() == sum(
            len(row["top_features"]) for row in version_rows
        )

    registry_kwargs = {"registry_dir": f"{tmp_path}/registry"}
    assert (
        explaining.explain_registered_model(spark, data_dir, **registry_kwargs)
        .first()
        .model_version
        == "v2"
    )
    assert (
        scoring.tree_explanations(spark, data_dir, version="v2", **registry_kwargs)
        .first()
        .reason_rank
        == 1
    )
    ranking_df = versions.feature_importance_ranking(spark, data_dir, **registry_kwargs)
    assert ranking_df.count() == 2 * len(rows[0]["contributions"])
    with pytest.raises(RegistryError, match="no version 'v3'"):
        explaining.explain_registered_model(
            spark, data_dir, version="v3", **registry_kwargs
        )


def test_point_in_time_features_exclude_data_after_application_date(spark):
    def make_loan(loan_id, day, loan_type):
        return {
            "loan_id": loan_id,
            "customer_id": 1,
            "application_date": day,
            "loan_type": loan_type,
            "loan_amount": 50,
        }

    loans = [
        make_loan(1, "2020-01-01", None),
        make_loan(2, "2021-01-01", "Auto"),
        make_loan(3, "2021-01-01", "Home"),
    ]
    pull_dates = {1: None, 2: "2021-01-01", 3: "2021-01-01", 4: "2021-01-02"}
    pulls = [
        {"credit_id": key, "customer_id": 1, "bureau_pull_date": day}
        for key, day in pull_dates.items()
    ] * 2
    tables = {
        CUSTOMERS: [{"customer_id": 1, "annual_income": 100}],
        CREDIT_PULLS: pulls,
        LOANS: loans,
    }
    features_df = compute_point_in_time_features(
        *(make_df(spark, *table) for table in tables.items())
    ).orderBy("loan_id")
    columns = (
        "credit_id",
        "credit_score_tier",
        "total_loans",
        "total_exposure_to_income",
        "loan_type_diversity",
    )
    assert features_df.select(*columns).collect() == [
        (None, None, 1, 0.5, 0),
        *[(3, "Very_Poor", 3, 1.5, 2)] * 2,
    ]


def test_backtest_scores_each_year_with_model_trained_on_prior_years(
    spark, training_dir, tmp_path
):
    rows = collect_records(
        monitoring.walk_forward_backtest(spark, training_dir, str(tmp_path))
    )
    report = read_json_file(tmp_path / "backtest" / "report.json")
    assert report["skipped_years"] == [2020]
    assert [fold["test_year"] for fold in report["years"]] == [
        2021,
        2022,
        2023,
        2024,
        2025,
    ]
    for fold in report["years"]:
        prior_row_count = sum(row["test_year"] < fold["test_year"] for row in rows)
        assert fold["train_rows"] == report["years"][0]["train_rows"] + prior_row_count
        assert fold["auc_roc"] == pytest.approx(
            compute_auc([row for row in rows if row["test_year"] == fold["test_year"]])
        )
        assert fold["train_rows"] < 1000 or fold["auc_roc"] > 0.73


def test_pipeline_resumes_after_interruption_and_scores_with_registered_model(
    spark, training_dir, tmp_path, monkeypatch
):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ModelRegistry, "save", raise_interrupted)
        end_to_end.raw_tables_to_decisions(spark, training_dir, str(tmp_path))
    monkeypatch.setattr(end_to_end, "fit_logistic", raise_interrupted)
    rows = collect_records(
        end_to_end.raw_tables_to_decisions(spark, training_dir, str(tmp_path))
    )

    test_rows = [row for row in rows if row["population"] == "test"]
    assert compute_auc(test_rows) > MIN_AUC
    assert (
        0 < len(rows) - len(test_rows) == sum(row["is_default"] is None for row in rows)
    )

    def compute_cost(threshold):
        misclassified = [
            row
            for row in test_rows
            if row["is_default"] != (row["probability"] >= threshold)
        ]
        return sum(100_000 if row["is_default"] else 10_000 for row in misclassified)

    best_threshold = min((percent / 100 for percent in range(5, 96)), key=compute_cost)
    assert {(row["model_version"], row["threshold"]) for row in rows} == {
        ("v1", best_threshold)
    }
    assert all(
        (row["risk_category"] == "High Risk") == (row["probability"] >= best_threshold)
        for row in rows
    )
