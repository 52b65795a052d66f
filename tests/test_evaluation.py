"""Tests for metrics, thresholds and calibration against known values and brute-force references."""

import csv
import json

import numpy as np
import pytest

from lendframe.frames import create_small_dataframe
from lendframe.operators import calibration, metrics
from lendframe.plans import evaluation, evaluation_sql
from lendframe.sources.schemas import SCORES
from tests.support import (
    collect_by_key,
    make_df,
    read_single_output_file,
    pairwise_auc,
    collect_records,
    run_sql,
)

CASES_DDL = "model string, is_default boolean, probability double"


def make_cases_df(spark, counts):
    """Build a DataFrame of scored cases from a ``{(model, is_default, probability): count}`` mapping."""
    return create_small_dataframe(
        spark, [case for case, count in counts.items() for _ in range(count)], CASES_DDL
    )


def test_metrics_match_known_confusion_matrices(spark):
    # tn, fp, fn and tp of four models on 2,000 loans, with their accuracy, precision, recall and F1.
    expected = {
        "a": ((1076, 296, 176, 452), [0.7640, 0.6043, 0.7197, 0.6570]),
        "b": ((1171, 201, 225, 403), [0.7870, 0.6672, 0.6417, 0.6542]),
        "c": ((1090, 282, 183, 445), [0.7675, 0.6121, 0.7086, 0.6568]),
        "d": ((1240, 132, 310, 318), [0.7790, 0.7067, 0.5064, 0.5900]),
    }
    cells = [(False, 0.49), (False, 0.5), (True, 0.49), (True, 0.5)]
    counts = {
        (model, *cell): n
        for model, (matrix, _) in expected.items()
        for cell, n in zip(cells, matrix, strict=True)
    }
    for model, row in collect_by_key(
        metrics.evaluate(make_cases_df(spark, counts), ["model"]), "model"
    ).items():
        assert [round(row[name], 4) for name in metrics.CONFUSION_RATIOS] == expected[
            model
        ][1]


def test_average_precision_is_not_interpolated(spark):
    cases_df = make_cases_df(
        spark,
        {
            ("m", False, 0.1): 1,
            ("m", True, 0.35): 1,
            ("m", False, 0.4): 1,
            ("m", True, 0.8): 1,
        },
    )
    (row,) = collect_records(metrics.evaluate(cases_df, ["model"]))
    assert (row["auc_roc"], row["auc_pr"], row["ks_statistic"]) == pytest.approx(
        (0.75, 5 / 6, 0.5)
    )


def test_approximate_metrics_handle_continuous_tied_and_single_class_scores(spark):
    rng = np.random.default_rng(2)
    scores = rng.beta(2, 5, 3000)
    labels = rng.random(3000) < scores
    rows = [
        ("smooth", bool(label), float(score))
        for label, score in zip(labels, scores, strict=True)
    ]
    rows += [("stuck", True, 1.0), ("stuck", False, 1.0), ("one_class", False, 0.0)]
    actual = collect_by_key(
        metrics.evaluate_approximately(
            create_small_dataframe(spark, rows, CASES_DDL), ["model"]
        ),
        "model",
    )
    assert actual["smooth"]["auc_roc"] == pytest.approx(
        pairwise_auc(labels, scores), abs=1e-4
    )
    assert list(actual["stuck"].values()) == ["stuck", 2, 1, 0.5, 0, 0]
    assert list(actual["one_class"].values()) == ["one_class", 1, 0, None, None, None]


def test_approximate_metrics_match_exact_metrics_on_score_log(spark, data_dir):
    actual = collect_by_key(
        evaluation.approximate_ranking_metrics(spark, data_dir), "model_version"
    )
    for expected in run_sql(evaluation_sql.MODEL_LEADERBOARD, data_dir).to_pylist():
        for name in ("cases", "auc_roc", "ks_statistic"):
            assert actual[expected["model_version"]][name] == pytest.approx(
                expected[name], abs=1e-3
            )


def test_calibration_matches_reference_bisection(spark, monkeypatch):
    monkeypatch.setattr(calibration, "VERSIONS_AT_ONCE", 2)
    valid_scores = {
        "spread": np.random.default_rng(4)
        .beta(0.4, 0.6, 400)
        .clip(1e-9, 1 - 1e-9)
        .tolist(),
        "stuck": [0.3] * 3,
        "extreme": [1e-300] * 5 + [1 - 1e-16] * 5,
    }
    rows = [
        {
            "score_id": 3 * loan_id + offset,
            "loan_id": loan_id,
            "model_version": version,
            "probability": probability,
        }
        for version, scores in valid_scores.items()
        for loan_id, score in enumerate(scores)
        for offset, probability in enumerate(
            [0.9, score, [0.0, 1.0, None, float("nan")][loan_id % 4]]
        )
    ]
    rows.append(
        {"score_id": 0, "loan_id": 0, "model_version": "unusable", "probability": 1.0}
    )
    actual = collect_by_key(
        calibration.calibrate(make_df(spark, SCORES, rows), 0.17), "model_version"
    )
    assert set(actual) == set(valid_scores)
    for version, scores in valid_scores.items():
        log_odds = np.log(scores) - np.log1p(-np.array(scores))
        low, high = -800.0, 800.0
        for _ in range(100):
            middle = (low + high) / 2
            low, high = (
                (middle, high)
                if np.exp(-np.logaddexp(0, -log_odds - middle)).mean() < 0.17
                else (low, middle)
            )
        row = actual[version]
        assert row["scores"] == len(scores)
        assert (row["shift"], row["calibrated_mean"]) == pytest.approx(
            (low, 0.17), abs=1e-9
        )
        assert row["one_step_mean"] == pytest.approx(
            np.exp(-np.logaddexp(0, -log_odds - row["one_step_shift"])).mean()
        )
    assert actual["stuck"]["shift"] == actual["stuck"]["one_step_shift"]


def test_calibration_job_converges_to_custom_target_rate(spark, data_dir):
    rows = collect_records(
        evaluation.calibrate_to_target_rate(spark, data_dir, target_rate=0.05)
    )
    assert [row["calibrated_mean"] for row in rows] == pytest.approx(
        [0.05] * len(rows), abs=1e-9
    )


def test_threshold_job_uses_full_cost_matrix_and_writes_reports(
    spark, data_dir, tmp_path
):
    costs = {"fn_cost": 50, "fp_cost": 10, "tn_cost": -2, "tp_cost": 1}
    optimal = collect_by_key(
        evaluation.optimize_decision_threshold(spark, data_dir, str(tmp_path), **costs),
        "model_version",
    )
    min_cost_sql = f"SELECT min(50 * fn + 10 * fp - 2 * tn + tp) FROM ({evaluation_sql.THRESHOLD_SWEEP})"
    assert (
        optimal["v12"]["total_cost"]
        == run_sql(f"{min_cost_sql} WHERE model_version = 'v12'", data_dir)[0][
            0
        ].as_py()
    )

    report = json.loads(
        read_single_output_file(tmp_path / "threshold_reports" / "model_version=v12")
    )
    assert report["optimal_threshold"]["threshold"] == optimal["v12"]["threshold"]
    assert report["cost_matrix"] == costs | {"asymmetry_ratio": 5}
    series = csv.DictReader(
        read_single_output_file(
            tmp_path / "threshold_series" / "model_version=v12"
        ).splitlines()
    )
    assert [float(point["threshold"]) for point in series] == [
        percent / 100 for percent in range(5, 96)
    ]


def test_writes_model_comparison_and_classification_reports(spark, data_dir, tmp_path):
    leaderboard = collect_records(
        evaluation.model_leaderboard(spark, data_dir, str(tmp_path)), "model_rank"
    )
    csv_rows = list(
        csv.DictReader(
            read_single_output_file(tmp_path / "model_comparison").splitlines()
        )
    )
    assert [row["model_version"] for row in csv_rows] == [
        row["model_version"] for row in leaderboard
    ]
    assert float(csv_rows[0]["auc_roc"]) == round(leaderboard[0]["auc_roc"], 4)

    evaluation.classification_report(spark, data_dir, str(tmp_path))
    text = read_single_output_file(
        tmp_path
        / "classification_reports"
        / f"model_version={leaderboard[0]['model_version']}"
    )
    assert text.splitlines()[-1].split() == [
        "actual",
        "Default",
        str(leaderboard[0]["fn"]),
        str(leaderboard[0]["tp"]),
    ]
