"""Shift a model's log-odds until its mean probability equals a target default rate."""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lendframe.frames import cached, materialize, create_small_dataframe
from lendframe.functions.columns import alias_columns
from lendframe.functions.numeric import logit, sigmoid
from lendframe.operators.metrics import get_latest_scores

VERSIONS_AT_ONCE = 50_000
SHIFT_TOLERANCE = 1e-10

_RESULT_DDL = (
    "model_version string, scores bigint, mean_probability double, "
    "one_step_shift double, one_step_mean double, shift double, calibrated_mean double"
)


def _logit(probability: float) -> float:
    return math.log(probability) - math.log1p(-probability)


@dataclass
class _RootFinder:
    """Newton solver for one model version. Falls back to bisection when a step leaves the bracket or stalls."""

    shift: float
    low: float
    high: float
    last_step: float = math.inf
    first_mean: float | None = None
    final_mean: float | None = None

    def advance(self, mean: float, slope: float, target_rate: float) -> None:
        """Update the shift or record convergence, given the current mean probability and its derivative."""
        self.first_mean = mean if self.first_mean is None else self.first_mean
        self.low, self.high = (
            (self.shift, self.high) if mean < target_rate else (self.low, self.shift)
        )
        # On the log-odds scale the mean is almost linear in the shift, so this converges in a few iterations.
        can_step = 0 < mean < 1 and slope > 0
        step = (
            (_logit(target_rate) - _logit(mean)) * mean * (1 - mean) / slope
            if can_step
            else math.inf
        )
        if min(abs(step), self.high - self.low) <= SHIFT_TOLERANCE:
            self.final_mean = mean
            return
        if (
            not self.low < self.shift + step < self.high
            or abs(step) > self.last_step / 2
        ):
            step = (self.low + self.high) / 2 - self.shift
        self.shift, self.last_step = self.shift + step, abs(step)


def calibrate(scores: DataFrame, target_rate: float) -> DataFrame:
    """Compute the log-odds shift that reaches the target rate, and its one-step approximation, per model version.

    Versions are solved together: each iteration runs one aggregation that returns a mean and a slope per version.
    If there are more than ``VERSIONS_AT_ONCE`` versions, they are processed in batches.
    """
    latest_scores = get_latest_scores(
        scores.filter("probability > 0 AND probability < 1")
    ).drop("loan_id")
    with cached(latest_scores):
        num_batches = (
            latest_scores.agg(F.approx_count_distinct("model_version")).first()[0]
            // VERSIONS_AT_ONCE
            + 1
        )
        batches = (
            latest_scores.filter(f"pmod(xxhash64(model_version), {num_batches}) = {i}")
            for i in range(num_batches)
        )
        return reduce(
            DataFrame.union,
            [
                materialize(_solve_shifts(batch, target_rate), "calibration")
                for batch in batches
            ],
        )


def _solve_shifts(latest_scores: DataFrame, target_rate: float) -> DataFrame:
    aggs = alias_columns(
        scores="count(*)",
        mean="avg(probability)",
        lowest="min(probability)",
        highest="max(probability)",
    )
    version_stats = latest_scores.groupBy("model_version").agg(*aggs).collect()
    one_step = {
        row.model_version: _logit(target_rate) - _logit(min(row.mean, row.highest))
        for row in version_stats
    }
    solvers = {
        row.model_version: _RootFinder(
            shift=one_step[row.model_version],
            low=_logit(target_rate) - _logit(row.highest),
            high=_logit(target_rate) - _logit(row.lowest),
        )
        for row in version_stats
    }
    while shifts := {
        version: solver.shift
        for version, solver in solvers.items()
        if solver.final_mean is None
    }:
        for row in _compute_shifted_means(latest_scores, shifts):
            solvers[row.model_version].advance(row.mean, row.slope, target_rate)

    rows = [
        (
            row.model_version,
            row.scores,
            row.mean,
            one_step[row.model_version],
            solver.first_mean,
            solver.shift,
            solver.final_mean,
        )
        for row, solver in zip(version_stats, solvers.values(), strict=True)
    ]
    return create_small_dataframe(latest_scores.sparkSession, rows, _RESULT_DDL)


def _compute_shifted_means(
    latest_scores: DataFrame, shifts: dict[str, float]
) -> list[Row]:
    shifts_df = create_small_dataframe(
        latest_scores.sparkSession, shifts.items(), "model_version string, shift double"
    )
    return (
        latest_scores.join(F.broadcast(shifts_df), "model_version")
        .withColumn("shifted", sigmoid(logit("probability") + F.col("shift")))
        .groupBy("model_version")
        .agg(*alias_columns(mean="avg(shifted)", slope="avg(shifted * (1 - shifted))"))
        .collect()
    )
