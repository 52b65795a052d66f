"""Train gradient-boosted trees, with any number of fits sharing each scan of the binned rows.

A scan aggregates gradients per leaf and bin; tasks emit only these histograms. Tree growth is pipelined: one tree gets
its leaf values while the next gets its last level, and so on, so a tree costs one scan instead of one per level. As a
result, upper-level split candidates use gradients that are stale by a few trees, and all candidates use quantized
gradients. Gains and leaf values always use current, high-precision gradients.

Sums are integer-valued and sampling is keyed by loan id, so a model does not depend on how the rows are partitioned.
"""

import math
import random
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendframe.frames import cached, temporary
from lendframe.functions.batches import (
    from_blocks,
    from_bytes,
    from_matrix,
    joined,
    to_blocks,
    to_bytes,
    to_matrix,
)
from lendframe.models import histograms, tree_growth
from lendframe.models.binning import Binning
from lendframe.models.forest import Node
from lendframe.models.model import Model, ModelInput
from lendframe.models.training_set import MIN_ROWS_PER_TASK, TrainingSet
from lendframe.models.tree_growth import BoostSetting, Router, Tests, Tree
from lendframe.session import session_settings

# Early stopping reserves one in N rows for validation. Their mean loss must drop by this much to count as improving.
VALIDATION_EVERY = 10
MIN_IMPROVEMENT = 1e-4

# Checkpoint the log-odds at this interval, so a scan only applies the trees added since the last checkpoint.
CHECKPOINT_INTERVAL_SCANS = 20

# Much of a batch's cost is per leaf, not per row, so Arrow batches are coalesced up to these row and byte limits.
ROWS_PER_BATCH = 2**16
_BYTES_PER_BATCH = 32 * 1024 * 1024

# Approximate histogram memory budget per task.
HISTOGRAM_BYTES_PER_TASK = 128 * 1024 * 1024
# Merge histograms on the driver, avoiding shuffles, only if their size across all tasks and scans is within this limit.
MAX_UNSHUFFLED_BYTES = 256 * 1024 * 1024

_MAX_PIPELINE_STAGES = 8
_MAX_ROWS_PER_TASK = 1_000_000
_NON_FEATURE_COLUMNS = ("is_default", "fold", "draw")
_SUMS_SCHEMA = "fit long, precise binary, histograms binary, is_narrow boolean"
# A hyperparameter search runs hundreds of shuffles, and their files are no longer needed once each scan finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass
class Booster:
    """Training state for one fit, including the trees built so far."""

    setting: BoostSetting
    held_out: int
    weights: tuple[float, float]
    intercept: float
    # Fixed-point resolution of the gradient sums.
    unit: float
    trees: list[Tree] = field(default_factory=list)
    steps: list[tuple[Router, np.ndarray]] = field(default_factory=list)
    growing: list[Tree] = field(default_factory=list)
    losses: list[float] = field(default_factory=list)
    saved_trees: int = 0
    is_finished: bool = False


class _ScanPlan(NamedTuple):
    """The state that tasks need to run one scan for one fit."""

    setting: BoostSetting
    held_out: int
    weights: tuple[float, float]
    unit: float
    unsaved_steps: list[tuple[Router, np.ndarray]]
    losses_wanted: int
    growing: list[tuple[Tree, Router]]


class _Sums(NamedTuple):
    """Partial aggregates over a subset of rows for one fit's scan.

    ``precise`` holds the validation row count and losses, followed by the leaf covers and sums of each fully grown
    tree. ``histograms`` holds the histograms of the remaining trees' open leaves.
    """

    precise: np.ndarray
    histograms: np.ndarray

    def plus(self, other: "_Sums") -> "_Sums":
        return _Sums(
            self.precise + other.precise,
            np.add(self.histograms, other.histograms, dtype=np.int64),
        )


class _ScanResult(NamedTuple):
    """The result of one scan for one fit."""

    losses: list[float]
    finished: list[Tree]
    growing: list[Tree]


class BinnedDataset(NamedTuple):
    """A training set with its binning and materialized binned rows."""

    data: TrainingSet
    binning: Binning
    rows: DataFrame


@contextmanager
def binned_rows(data: TrainingSet) -> Iterator[BinnedDataset]:
    """Bin the training set and materialize it for the duration of the context."""
    data.class_counts()
    binning = Binning.fit(data)
    with temporary(binning.transform(data.rows), "bins") as binned_df:
        yield BinnedDataset(data, binning, binned_df)


def fit_boosted(
    data: TrainingSet, setting: BoostSetting, held_out: int | None = None
) -> Model:
    """Fit a model with the given hyperparameters on all rows outside the held-out fold."""
    with binned_rows(data) as binned:
        return to_model(binned, *train_boosters(binned, [(setting, held_out)]))


def train_boosters(
    binned: BinnedDataset, requests: Sequence[tuple[BoostSetting, int | None]]
) -> list[Booster]:
    """Train one booster per pair of setting and held-out fold (``None`` for no holdout). No tree is grown twice."""
    boosters = [_init_booster(binned.data, *request) for request in requests]
    num_partitions = _choose_row_partition_count(binned, boosters)
    record_dtype = _record_dtype(binned.binning, len(boosters))
    blocks_df = _pack_blocks(
        binned.rows, record_dtype, [booster.intercept for booster in boosters]
    )
    with ExitStack() as checkpoint_stack:
        while True:
            # Repartition evenly to avoid stragglers, since every scan waits for its slowest task.
            with cached(blocks_df.repartition(num_partitions)) as cached_df:
                for _ in range(CHECKPOINT_INTERVAL_SCANS):
                    active_fit_ids = [
                        fit_id
                        for fit_id, booster in enumerate(boosters)
                        if not booster.is_finished
                    ]
                    if not active_fit_ids:
                        return boosters
                    scans = {
                        fit_id: _plan_next_scan(boosters[fit_id], binned.binning)
                        for fit_id in active_fit_ids
                    }
                    for fit_id, result in _run_scans(
                        cached_df, record_dtype, num_partitions, scans, binned.binning
                    ).items():
                        _apply_scan_result(boosters[fit_id], result, binned.binning)
                # Drop the previous checkpoint only after the new one has been written.
                with checkpoint_stack.pop_all():
                    updated_df = _update_log_odds(cached_df, record_dtype, boosters)
                    blocks_df = checkpoint_stack.enter_context(
                        temporary(updated_df, "log-odds")
                    )


def score_held_out_rows(
    binned: BinnedDataset, boosters: Sequence[Booster]
) -> DataFrame:
    """Score each booster's held-out rows, returning ``fit`` (its index), ``is_default`` and ``score`` (log-odds)."""
    fits = [
        (booster.held_out, booster.intercept, booster.steps) for booster in boosters
    ]

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in joined(batches, ROWS_PER_BATCH, _BYTES_PER_BATCH):
            for fold in batch["fold"].unique().to_pylist():
                rows = batch.filter(batch["fold"].to_numpy() == fold)
                columns = _transpose_bins(from_bytes(rows["bins"], np.uint8))
                split_cache = {}
                labels = rows["is_default"]
                for fit_id, (held_out, intercept, steps) in enumerate(fits):
                    if held_out == fold:
                        scores = _apply_boosting_steps(
                            np.full(len(rows), intercept), columns, split_cache, steps
                        )
                        yield pa.record_batch(
                            {
                                "fit": np.full(len(rows), fit_id),
                                "is_default": labels,
                                "score": scores,
                            }
                        )

    return binned.rows.mapInArrow(
        score_partition, "fit long, is_default boolean, score double"
    )


def to_model(binned: BinnedDataset, booster: Booster) -> Model:
    """Convert a booster to a model of unscaled features. A feature's importance is its share of the split gain."""
    nodes, gains = zip(*iter_nodes_with_gains(binned.binning, booster))
    num_features = len(binned.data.positions)
    feature_gains = np.bincount(
        [node.feature_index for node in nodes],
        [gain or 0.0 for gain in gains],
        num_features + 1,
    )[1:]
    feature_stats = zip(
        binned.data.positions,
        feature_gains / (feature_gains.sum() or 1),
        binned.data.means,
        strict=True,
    )
    inputs = tuple(
        ModelInput(position.feature, float(importance), train_mean=float(mean))
        for position, importance, mean in feature_stats
    )
    return Model(booster.intercept, inputs, nodes)


def iter_nodes_with_gains(
    binning: Binning, booster: Booster
) -> Iterator[tuple[Node, float | None]]:
    """Yield each node with its split gain. A node's cover counts all of the fit's rows, sampled or not."""
    for tree in booster.trees:
        leaf_values = dict(zip(tree.leaves, tree.values.tolist()))
        node_numbers = {
            node: node_no for node_no, node in enumerate(sorted(tree.covers))
        }
        for node, node_no in node_numbers.items():
            if node in leaf_values:
                yield Node(
                    tree.number,
                    node_no,
                    0,
                    0.0,
                    -1,
                    -1,
                    leaf_values[node],
                    tree.covers[node],
                ), None
                continue
            cell, gain = tree.splits[node]
            split = int(binning.input[cell]) + 1, float(binning.limit[cell])
            children = node_numbers[2 * node], node_numbers[2 * node + 1]
            yield Node(
                tree.number, node_no, *split, *children, 0.0, tree.covers[node]
            ), gain


def find_early_stopping_round(losses: Sequence[float], patience: int) -> int | None:
    """Return the tree count at which early stopping triggers, or ``None``, given the validation loss after each tree."""
    best_loss, best_round = math.inf, 0
    for num_trees, loss in enumerate(losses, start=1):
        if loss < best_loss - MIN_IMPROVEMENT:
            best_loss, best_round = loss, num_trees
        elif num_trees - best_round >= patience:
            return num_trees
    return None


def _init_booster(
    data: TrainingSet, setting: BoostSetting, held_out: int | None
) -> Booster:
    weights = (
        data.balanced_weights(held_out)
        if setting.balanced
        else (1.0, setting.default_weight)
    )
    weighted_negatives, weighted_positives = np.multiply(
        data.class_counts(held_out), weights
    )
    # Use the finest resolution that keeps every sum over all rows exact in a double.
    unit = 2.0 ** (math.ceil(math.log2(weighted_negatives + weighted_positives)) - 50)
    return Booster(
        setting,
        -1 if held_out is None else held_out,
        weights,
        math.log(weighted_positives / weighted_negatives),
        unit,
    )


def _trees_per_scan(setting: BoostSetting) -> int:
    return max(int(round(setting.joint_step / setting.learning_rate, 6)), 1)


def _estimate_max_scans(setting: BoostSetting) -> int:
    """Estimate the number of scans a fit needs without early stopping."""
    return math.ceil(setting.trees / _trees_per_scan(setting)) + (
        setting.max_depth or _MAX_PIPELINE_STAGES
    )


def _plan_next_scan(booster: Booster, binning: Binning) -> _ScanPlan:
    """Plan the booster's next scan, adding new trees to its pipeline."""
    setting = booster.setting
    trees_per_scan = _trees_per_scan(booster.setting)
    start = len(booster.trees) + len(booster.growing)
    end = min(
        start + trees_per_scan,
        len(booster.trees) + _MAX_PIPELINE_STAGES * trees_per_scan,
        setting.trees,
    )
    growing = [
        (tree, tree.router(binning))
        for tree in [*booster.growing, *map(Tree, range(start, end))]
    ]
    num_pending_losses = (
        len(booster.trees) - len(booster.losses) if setting.patience else 0
    )
    unsaved_steps = booster.steps[booster.saved_trees :]
    return _ScanPlan(
        setting,
        booster.held_out,
        booster.weights,
        booster.unit,
        unsaved_steps,
        num_pending_losses,
        growing,
    )


def _apply_scan_result(booster: Booster, result: _ScanResult, binning: Binning) -> None:
    losses, finished, growing = result
    booster.losses += losses
    booster.trees += finished
    booster.steps += [(tree.router(binning), tree.values) for tree in finished]
    booster.growing = growing
    max_trees = (
        find_early_stopping_round(booster.losses, booster.setting.patience)
        or booster.setting.trees
    )
    if len(booster.trees) >= max_trees:
        booster.trees, booster.steps, booster.is_finished = (
            booster.trees[:max_trees],
            booster.steps[:max_trees],
            True,
        )


def _choose_row_partition_count(
    binned: BinnedDataset, boosters: Sequence[Booster]
) -> int:
    """Choose the number of row partitions. Small datasets use fewer and parallelize across fits instead."""
    num_rows = binned.data.size
    num_cores = binned.rows.sparkSession.sparkContext.defaultParallelism
    num_groups = max(
        min(num_cores // max(2 * num_rows // ROWS_PER_BATCH, 2), len(boosters)), 1
    )
    return max(
        min(num_cores // num_groups, num_rows // MIN_ROWS_PER_TASK), 2
    ) * math.ceil(num_rows / num_cores / _MAX_ROWS_PER_TASK)


def _run_scans(
    blocks_df: DataFrame,
    record_dtype: np.dtype,
    num_partitions: int,
    scans: dict[int, _ScanPlan],
    binning: Binning,
) -> dict[int, _ScanResult]:
    """Run the scans in one Spark job, split by row partition and, for small data or large histograms, by fit."""
    spark = blocks_df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    histogram_bytes = (
        24
        * len(binning.input)
        * sum(len(tree.open) for scan in scans.values() for tree, _ in scan.growing)
    )
    num_groups = min(
        max(
            num_cores // num_partitions,
            math.ceil(histogram_bytes / HISTOGRAM_BYTES_PER_TASK),
            1,
        ),
        len(scans),
    )
    scan_groups = [
        dict(list(scans.items())[group::num_groups]) for group in range(num_groups)
    ]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _sum_rows(
            scan_groups,
            binning,
            (_unpack_blocks(batch, record_dtype, scan_groups) for batch in batches),
        )

    group_dfs = [
        blocks_df.selectExpr("*", f"{group} AS fits") for group in range(num_groups)
    ]
    partial_sums_df = reduce(DataFrame.union, group_dfs).mapInArrow(
        sum_partition, _SUMS_SCHEMA
    )
    if (
        histogram_bytes
        * num_partitions
        * max(_estimate_max_scans(scan.setting) for scan in scans.values())
        <= MAX_UNSHUFFLED_BYTES
    ):
        sums_by_fit = _merge_partial_sums(partial_sums_df.toArrow().to_batches())
        return {
            fit_id: _build_scan_result(scan, sums_by_fit[fit_id], binning)
            for fit_id, scan in scans.items()
        }

    scans_without_steps = {
        fit_id: scan._replace(unsaved_steps=[]) for fit_id, scan in scans.items()
    }

    def build_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fit_id, sums in _merge_partial_sums(batches).items():
            result = _build_scan_result(scans_without_steps[fit_id], sums, binning)
            yield pa.record_batch(
                {"fit": [fit_id], "outcome": [cloudpickle.dumps(result)]}
            )

    sums_by_fit = partial_sums_df.repartition(
        min(len(scans), num_cores), "fit"
    ).groupBy("fit")
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        results = sums_by_fit.applyInArrow(
            build_results, "fit long, outcome binary"
        ).collect()
    return {fit_id: cloudpickle.loads(result) for fit_id, result in results}


def _merge_partial_sums(batches: Iterable[pa.RecordBatch]) -> dict[int, _Sums]:
    """Merge the partial sums from ``_sum_rows`` into one total per fit."""
    totals = {}
    for fit_id, precise, bin_sums, is_int32 in (
        row for batch in batches for row in zip(*batch.columns)
    ):
        bin_sums = np.frombuffer(
            bin_sums.as_buffer(), np.int32 if is_int32.as_py() else np.int64
        )
        _accumulate_sums(
            totals, fit_id.as_py(), _Sums(np.frombuffer(precise.as_buffer()), bin_sums)
        )
    return totals


def _accumulate_sums(totals: dict[int, _Sums], fit_id: int, sums: _Sums) -> None:
    totals[fit_id] = totals[fit_id].plus(sums) if fit_id in totals else sums


def _transpose_bins(bins: np.ndarray) -> np.ndarray:
    """Transpose the bins to feature-major order, working in chunks that fit in the CPU cache for speed."""
    columns = np.empty(bins.shape[::-1], np.uint8)
    chunk_size = 256
    for start in range(0, len(bins), chunk_size):
        columns[:, start : start + chunk_size] = bins[start : start + chunk_size].T
    return columns


def _record_dtype(binning: Binning, num_fits: int) -> np.dtype:
    """Return the structured dtype for a binned row and its per-fit log-odds."""
    fields = [
        ("log_odds", np.float64, (num_fits,)),
        ("draw", np.int64),
        ("fold", np.int32),
        ("is_default", bool),
    ]
    return np.dtype([*fields, ("bins", np.uint8, binning.first.shape)], align=True)


def _pack_blocks(
    binned_df: DataFrame, record_dtype: np.dtype, intercepts: Sequence[float]
) -> DataFrame:
    """Pack binned rows and their initial log-odds, several per ``block``, to reduce Spark's per-row scan overhead."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = np.zeros(len(batch), record_dtype)
            records["log_odds"], records["bins"] = intercepts, from_bytes(
                batch["bins"], np.uint8
            )
            for name in _NON_FEATURE_COLUMNS:
                records[name] = batch[name].to_numpy(zero_copy_only=False)
            yield pa.record_batch({"block": to_blocks(records)})

    return binned_df.mapInArrow(pack_partition, "block binary")


def _unpack_blocks(
    batch: pa.RecordBatch,
    record_dtype: np.dtype,
    scan_groups: list[dict[int, _ScanPlan]],
) -> pa.RecordBatch:
    """Unpack blocks into rows, keeping only the log-odds for the batch's group of fits."""
    records = from_blocks(batch["block"], record_dtype)
    group = batch["fits"][0].as_py()
    columns = {name: records[name].copy() for name in _NON_FEATURE_COLUMNS} | {
        "bins": to_bytes(records["bins"])
    }
    log_odds = from_matrix(records["log_odds"][:, list(scan_groups[group])])
    return pa.record_batch(
        columns | {"fits": np.full(len(records), group), "log_odds": log_odds}
    )


def _apply_boosting_steps(
    log_odds: np.ndarray,
    columns: np.ndarray,
    split_cache: Tests,
    steps: Sequence[tuple[Router, np.ndarray]],
) -> np.ndarray:
    log_odds = log_odds.copy()
    for router, leaf_values in steps:
        log_odds += leaf_values.take(
            router.leaves_of(columns, split_cache), mode="clip"
        )
    return log_odds


def _sum_rows(
    scan_groups: list[dict[int, _ScanPlan]],
    binning: Binning,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in joined(batches, ROWS_PER_BATCH, _BYTES_PER_BATCH):
        columns = _transpose_bins(from_bytes(batch["bins"], np.uint8))
        scans = scan_groups[batch["fits"][0].as_py()]
        split_cache = {}
        cells = histograms.Cells.of(columns.T, binning)
        for (fit_id, scan), log_odds in zip(
            scans.items(), to_matrix(batch["log_odds"], len(scans)).T
        ):
            _accumulate_sums(
                totals,
                fit_id,
                _sum_batch(scan, batch, columns, split_cache, cells, log_odds),
            )
    for fit_id, (precise, cells) in totals.items():
        is_int32 = np.abs(cells).max(initial=0) < 2**31
        cells = cells.astype(np.int32 if is_int32 else np.int64, copy=False)
        row = {
            "fit": fit_id,
            "precise": precise.tobytes(),
            "histograms": cells.tobytes(),
            "is_narrow": is_int32,
        }
        yield pa.RecordBatch.from_pylist([row])


def _sum_batch(
    scan: _ScanPlan,
    batch: pa.RecordBatch,
    columns: np.ndarray,
    split_cache: Tests,
    cells: histograms.Cells,
    log_odds: np.ndarray,
) -> _Sums:
    labels = batch["is_default"].to_numpy(zero_copy_only=False)
    sampling_keys = batch["draw"].to_numpy().view(np.uint64)
    in_train_folds = batch["fold"].to_numpy() != scan.held_out
    is_validation = (
        in_train_folds & (sampling_keys % VALIDATION_EVERY == 0)
        if scan.setting.patience
        else np.zeros_like(in_train_folds)
    )
    is_training = in_train_folds & ~is_validation
    eval_start = len(scan.unsaved_steps) - scan.losses_wanted
    precise = [[float(np.count_nonzero(is_validation))]]
    log_odds = _apply_boosting_steps(
        log_odds, columns, split_cache, scan.unsaved_steps[:eval_start]
    )
    for step in scan.unsaved_steps[eval_start:]:
        log_odds = _apply_boosting_steps(log_odds, columns, split_cache, [step])
        losses = np.logaddexp(
            0, log_odds[is_validation] * np.where(labels[is_validation], -1, 1)
        )
        precise.append([np.rint(losses / scan.unit).sum()])

    probability = (1 + np.tanh(log_odds * 0.5)) * 0.5
    weight = np.take(scan.weights, labels)
    gradient = weight * (probability - labels)
    hessian = weight * probability * (1 - probability)
    scaled_derivatives = [np.rint(gradient / scan.unit), np.rint(hessian / scan.unit)]
    open_trees = []
    for tree, router in scan.growing:
        leaf_ids, num_leaves, is_excluded = (
            router.leaves_of(columns, split_cache),
            router.leaves,
            ~is_training,
        )
        if scan.setting.row_share < 1:
            sample_hashes = sampling_keys * np.uint64(
                random.Random(tree.number).getrandbits(64) | 1
            )
            is_excluded |= sample_hashes > int(scan.setting.row_share * 2**64)
        # Excluded rows go into an extra bucket, which is discarded.
        bucket_ids = np.maximum(
            leaf_ids, is_excluded.view(np.uint8) * leaf_ids.dtype.type(num_leaves)
        )
        if tree.open:
            open_trees.append((bucket_ids, len(tree.open)))
            continue
        covers = [
            np.count_nonzero((leaf_ids == leaf_id) & in_train_folds)
            for leaf_id in range(num_leaves)
        ]
        sample_counts = [
            np.count_nonzero(bucket_ids == leaf_id) for leaf_id in range(num_leaves)
        ]
        precise += [
            covers,
            *(
                np.bincount(bucket_ids, derivative, num_leaves)[:num_leaves]
                for derivative in scaled_derivatives
            ),
            sample_counts,
        ]
    quantized = (
        histograms.pack(gradient, hessian, max(scan.weights), sampling_keys)
        * is_training
    )
    return _Sums(
        np.concatenate(precise), histograms.sum_by_leaf(cells, quantized, open_trees)
    )


def _build_scan_result(scan: _ScanPlan, sums: _Sums, binning: Binning) -> _ScanResult:
    """Compute the validation losses, newly finished trees and still-growing trees from the global sums."""
    (validation_count,), losses, remaining_stats = np.split(
        sums.precise, [1, 1 + scan.losses_wanted]
    )
    leaf_histograms = sums.histograms.reshape(3, -1, len(binning.input) + 1)
    histogram_scale = histograms.units(max(scan.weights))[:, None, None]
    precise_scale = np.array([[scan.unit], [scan.unit], [1]])
    finished, growing = [], []
    for tree, router in scan.growing:
        if tree.open:
            totals, left_sums = histograms.sums_below(
                leaf_histograms[:, : len(tree.open)], binning
            )
            leaf_histograms = leaf_histograms[:, len(tree.open) :]
            growing.append(
                tree_growth.deepen(
                    tree,
                    totals * histogram_scale,
                    left_sums * histogram_scale,
                    scan.setting,
                    binning,
                )
            )
            continue
        leaf_stats = remaining_stats[: 4 * router.leaves].reshape(4, -1)
        remaining_stats = remaining_stats[4 * router.leaves :]
        if growing or len(finished) == _trees_per_scan(scan.setting):
            growing.append(tree)
        else:
            finished.append(
                tree_growth.finish(
                    tree, leaf_stats[1:] * precise_scale, leaf_stats[0], scan.setting
                )
            )
    return _ScanResult(
        (losses * scan.unit / max(validation_count, 1)).tolist(), finished, growing
    )


def _update_log_odds(
    blocks_df: DataFrame, record_dtype: np.dtype, boosters: Sequence[Booster]
) -> DataFrame:
    """Apply unsaved trees to the log-odds and mark them as saved, skipping any still awaiting a validation loss."""
    unsaved_steps = []
    for booster in boosters:
        num_ready_trees = len(
            booster.losses if booster.setting.patience else booster.trees
        )
        unsaved_steps.append(
            []
            if booster.is_finished
            else booster.steps[booster.saved_trees : num_ready_trees]
        )
        booster.saved_trees = num_ready_trees

    def update_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = from_blocks(batch["block"], record_dtype).copy()
            columns = _transpose_bins(records["bins"])
            split_cache = {}
            for fit_id, steps in enumerate(unsaved_steps):
                records["log_odds"][:, fit_id] = _apply_boosting_steps(
                    records["log_odds"][:, fit_id], columns, split_cache, steps
                )
            yield pa.record_batch({"block": to_blocks(records)})

    return blocks_df.mapInArrow(update_partition, "block binary")
