"""Tests for registering, loading, retiring and scoring with model versions."""

import csv
from datetime import datetime

import pytest

from lendframe.errors import RegistryError
from lendframe.plans import scoring, versions
from lendframe.sources.registry import ModelRegistry
from lendframe.sources.schemas import FORMS, MODEL_VERSIONS, REQUESTS, TRAINING_REPORTS
from lendframe.sources.tables import read_table
from tests.odd_tables import copy_tables
from tests.support import (
    collect_by_key,
    append_rows,
    read_single_output_file,
    collect_records,
)


def test_version_names_must_be_v_followed_by_digits(spark, tmp_path):
    names = ["v10", "v9", "v09", "V11", "v", "v12\n", " v13", "v١٤", "v1.5", "v-2"]
    input_dir = append_rows(
        tmp_path,
        MODEL_VERSIONS,
        [{"model_version": name, "intercept": 0.0} for name in names],
    )
    version_rows = collect_records(
        versions.list_model_versions(spark, input_dir), "list_position"
    )
    assert [row["model_version"] for row in version_rows] == ["v09", "v9", "v10"]
    assert [row["is_latest"] for row in version_rows] == [False, False, True]
    assert ModelRegistry(spark, input_dir).metadata().model_version == "v10"


def test_dashboard_handles_invalid_types_and_duplicate_model_names(spark, tmp_path):
    # Synthetic report, deliberately corrupted.
    report = '{"model_details": {"a": {}, "b": {"metrics": {"auc_roc": "high"}}, "a": {"metrics": {"auc_roc": 0.7}}}}'
    dashboard_df = versions.model_dashboard(
        spark,
        append_rows(tmp_path, TRAINING_REPORTS, [{"run_id": 1, "report": report}]),
    )
    assert dashboard_df.orderBy("model_rank").select(
        "model_name", "auc_roc"
    ).collect() == [("a", 0.7), ("b", None)]


def test_malformed_report_entry_does_not_affect_other_models(spark, tmp_path):
    # Synthetic report, deliberately corrupted.
    report = '{"model_details":{"b":[1],"logistic":{"metrics":{"auc_roc":0.8}}}}'
    input_dir = append_rows(
        tmp_path,
        TRAINING_REPORTS,
        [{"run_id": 1, "report": report, "saved_models": ["logistic"]}],
    )
    dashboard_df = versions.model_dashboard(spark, input_dir).select(
        "model_name", "auc_roc"
    )
    assert dict(dashboard_df.collect()) == {"logistic": 0.8, "b": None}
    assert versions.register_trained_models(spark, input_dir).first().auc_roc == 0.8


def test_versions_without_models_have_metadata_but_are_not_served(
    spark, data_dir, tmp_path
):
    metadata = collect_by_key(
        versions.model_version_metadata(spark, data_dir, str(tmp_path)), "model_version"
    )
    assert [
        [name for name in metadata if metadata[name][flag]]
        for flag in ("is_retired", "is_active")
    ] == [["v5"], ["v12"]]
    new_entry = metadata["v13"]
    assert (
        new_entry["has_model"],
        new_entry["trained_at"],
        new_entry["feature_count"],
    ) == (False, None, 0)
    assert new_entry["notes"].startswith("Registered from existing training run (20")
    assert (
        new_entry["registered_at"]
        and spark.version in new_entry["software"]
        and new_entry["settings"]
    )

    registry_dir = f"{tmp_path}/registry"
    responses_df = scoring.score_api_requests(
        spark, data_dir, registry_dir=registry_dir
    )
    assert {row["model_version"] for row in collect_records(responses_df)} == {
        "v12",
        None,
    }
    with pytest.raises(RegistryError, match="it has no model"):
        ModelRegistry(spark, registry_dir).activate("v13")


def test_settings_are_listed_only_for_a_json_object(spark, tmp_path):
    payloads = [
        None,
        "[1]",
        '{"a": 1} more',
        '{"b": "2", "a": 1e-2, "Z": [3], "c": null}',
    ]
    rows = [
        {"model_version": f"v{number}", "hyperparameters": payload}
        for number, payload in enumerate(payloads)
    ]
    input_dir = append_rows(tmp_path, MODEL_VERSIONS, rows)
    latest = versions.describe_model_version(spark, input_dir).first()
    assert latest.settings == [
        ("Z", None, None),
        ("a", 0.01, None),
        ("b", None, "2"),
        ("c", None, None),
    ]
    for version in ("v0", "v1", "v2"):
        assert (
            versions.describe_model_version(spark, input_dir, version=version)
            .first()
            .settings
            == []
        )
    assert versions.describe_model_version(spark, input_dir, version="v4").isEmpty()


def test_older_and_retired_versions_can_be_activated(spark, data_dir, tmp_path):
    rolled_back_df = versions.activate_model_version(
        spark, data_dir, str(tmp_path), version="v3"
    )
    assert rolled_back_df.filter("is_active").first().model_version == "v3"
    registry = ModelRegistry(spark, f"{tmp_path}/registry")
    assert registry.retire("v3") == "v12"
    for _ in range(2):
        registry.activate("v7", datetime(2999, 1, 1))
    registry.activate("v3")
    assert registry.load().version == "v3"
    assert [activation.version for activation in registry.activations()] == [
        "v3",
        "v3",
        "v7",
    ]


def test_registration_is_idempotent_and_preserves_existing_entries(
    spark, data_dir, tmp_path
):
    first_run = collect_records(
        versions.register_trained_models(spark, data_dir, str(tmp_path)),
        "model_version",
    )
    assert (
        collect_records(
            versions.register_trained_models(spark, data_dir, str(tmp_path)),
            "model_version",
        )
        == first_run
    )

    entries = collect_by_key(
        ModelRegistry(spark, f"{tmp_path}/registry").entries(), "model_version"
    )
    for existing in collect_records(read_table(spark, data_dir, MODEL_VERSIONS)):
        assert existing.items() <= entries.pop(existing["model_version"]).items()
    assert len(entries) == len(first_run)
    assert all(
        ("spark", spark.version) in entry["software"] and entry["registered_at"]
        for entry in entries.values()
    )
    assert "learning_rate" in entries["v13"]["hyperparameters"]
    with pytest.raises(RegistryError, match="v13 is missing"):
        ModelRegistry(spark, f"{tmp_path}/registry").load("v13")
    skipped_df = spark.read.csv(f"{tmp_path}/skipped_models", header=True)
    assert {row.reason for row in skipped_df.collect()} == {
        "unreadable_report",
        "not_saved",
        "unknown_model",
    }


def test_repeated_rollback_retires_only_one_version(spark, data_dir, tmp_path):
    for _ in range(2):
        change = versions.rollback_and_rescore(spark, data_dir, str(tmp_path)).first()
        assert (change.retired_version, change.active_version) == ("v12", "v11")
    registry = ModelRegistry(spark, f"{tmp_path}/registry")
    assert registry.entries().filter("retired_at IS NOT NULL").count() == 1
    assert registry.load().version == "v11"
    assert registry.load("v12").model == ModelRegistry(spark, data_dir).load().model


def test_last_remaining_version_cannot_be_retired(spark, tmp_path):
    registry = ModelRegistry(
        spark,
        append_rows(
            tmp_path, MODEL_VERSIONS, [{"model_version": f"v{n}"} for n in (1, 2)]
        ),
    )
    assert registry.retire("v2") == "v1"
    with pytest.raises(RegistryError, match="no other version"):
        registry.retire("v1")


def test_scoring_without_matching_version_raises_registry_error(
    spark, data_dir, tmp_path
):
    input_dir = copy_tables(data_dir, tmp_path, FORMS, REQUESTS)
    with pytest.raises(RegistryError, match="no active model version"):
        scoring.score_api_requests(spark, input_dir)
    with pytest.raises(RegistryError, match="no active logistic version"):
        scoring.score_application_forms(spark, input_dir)
    with pytest.raises(RegistryError, match="no version 'v6'"):
        scoring.score_api_requests(spark, data_dir, version="v6")
    with pytest.raises(RegistryError, match="no model of version 'v6'"):
        scoring.tree_explanations(spark, data_dir, version="v6")


def test_requests_are_scored_or_quarantined_with_pinned_version(
    spark, data_dir, tmp_path
):
    results = collect_by_key(
        scoring.score_api_requests(spark, data_dir, str(tmp_path), version="v2"),
        "request_id",
    )
    responses = collect_by_key(
        spark.read.parquet(f"{tmp_path}/responses"), "request_id"
    )
    quarantined = collect_by_key(
        spark.read.parquet(f"{tmp_path}/checked/api_requests/verdict=quarantined"),
        "request_id",
    )
    assert sorted([*responses, *quarantined]) == sorted(results)
    assert {(row["model_name"], row["threshold"]) for row in responses.values()} == {
        ("unknown", 0.5)
    }
    assert ("High Risk", "#ef4444") in {
        (row["risk_category"], row["risk_color"]) for row in responses.values()
    }
    assert any(row["payload"] and row["bad_fields"] for row in quarantined.values())


def test_feature_importances_are_written_per_version_in_rank_order(
    spark, data_dir, tmp_path
):
    versions.feature_importance_ranking(spark, data_dir, str(tmp_path))
    rows = list(
        csv.DictReader(
            read_single_output_file(
                tmp_path / "feature_importance" / "model_version=v11"
            ).splitlines()
        )
    )
    assert [int(row["importance_rank"]) for row in rows] == list(range(1, 67))
    expected_names = {
        "Enquiries Last 6M (Missing)",
        "Loan Type: Credit Card",
        "Loan Type: diversity",
        "Overdue 30 Count",
    }
    assert expected_names <= {row["display_name"] for row in rows}
