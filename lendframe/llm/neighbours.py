"""Approximate nearest neighbour search by inner product, using a random-projection forest and exact reranking.

The forest is fitted on a bounded sample, and every row is assigned to one leaf per tree. Each query probes leaves from
a priority queue shared by all trees. The number of probes is calibrated against brute force to reach the target recall.
Queries and rows are cogrouped by leaf, in tiles of bounded size.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendframe.frames import create_empty_dataframe
from lendframe.functions.batches import from_matrix
from lendframe.llm import ragged
from lendframe.llm.documents import stage_dataframe
from lendframe.llm.projection_forest import ProjectionForest, fit_forest

MAX_SAMPLE_VALUES = 2**22
CALIBRATION_QUERIES = 256
TILE_ROWS = 8192

_MIN_DEPTH = 4
_MIN_SAMPLE_PER_LEAF = 8
_SCORES_PER_BATCH = 2**20
_NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"
_CANDIDATES_SCHEMA = "query_id long, found array<struct<vec_id: long, score: double>>"


@dataclass(frozen=True)
class NeighbourIndex:
    """A fitted forest and the rows (``vec_id``, ``embedding``, ``leaves``) that can appear in a top-``k`` result."""

    rows: DataFrame
    forest: ProjectionForest
    leaf_sizes: np.ndarray
    dimensions: int
    k: int


def find_nearest_neighbours(
    candidates: DataFrame,
    queries: DataFrame,
    *,
    k: int = 20,
    recall: float = 0.97,
    **index_settings: int,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` largest inner products found per query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id, and gets
    all candidates if there are fewer than ``k``. Scores are exact in double precision, and ties go to the smaller id.

    Rows are dropped if their id is null, or their vector is null, zero, has a null or non-finite component, or differs
    from the most common candidate dimension. Rows are deduplicated, and an id with several vectors keeps its best
    score. The result is empty if there are no candidates or no queries.
    """
    index = build_index(candidates, k=k, **index_settings)
    if index is None:
        return create_empty_dataframe(candidates.sparkSession, _NEIGHBOURS_SCHEMA)
    return search(index, queries, calibrate_leaf_count(index, queries, recall))


def build_index(
    candidates: DataFrame,
    *,
    k: int,
    trees: int = 8,
    leaf_rows: int = 512,
    sample_values: int = MAX_SAMPLE_VALUES,
    seed: int = 42,
) -> NeighbourIndex | None:
    """Fit a forest on at most ``sample_values`` scalars and index all valid rows. Return None if no row is valid."""
    if min(k, trees, leaf_rows) < 1:
        raise ValueError("k, trees and leaf_rows must be at least 1.")
    dimension_counts = (
        _filter_valid_vectors(candidates)
        .groupBy(F.size("embedding").alias("dimensions"))
        .count()
    )
    most_common = dimension_counts.orderBy(F.desc("count"), "dimensions").first()
    if most_common is None:
        return None

    # Duplicate vectors tie for every query, so only the first k, excluding the query itself, can appear in a result.
    duplicate_rank = F.dense_rank().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    valid_vectors = (
        _filter_valid_vectors(candidates, most_common.dimensions)
        .distinct()
        .withColumn("place", duplicate_rank)
    )
    vectors = stage_dataframe(
        valid_vectors.filter(F.col("place") <= k + 1).drop("place"), "vectors"
    )

    sample = _embeddings_to_matrix(
        _sample_vectors(vectors, max(sample_values // most_common.dimensions, 1))[
            "embedding"
        ]
    )
    target_depth = max(int(math.log2(vectors.count() / leaf_rows)), _MIN_DEPTH)
    depth = min(
        target_depth, max((len(sample) // _MIN_SAMPLE_PER_LEAF).bit_length() - 1, 0)
    )
    forest = fit_forest(sample, trees, depth, seed)

    @F.arrow_udf("array<int>")
    def assign_leaves(embeddings: pa.Array) -> pa.Array:
        return from_matrix(forest.leaves_of(_embeddings_to_matrix(embeddings)))

    indexed_vectors = stage_dataframe(
        vectors.withColumn("leaves", assign_leaves("embedding")), "indexed-vectors"
    )
    leaf_sizes = np.zeros(trees * forest.leaves_per_tree, np.int64)
    for leaf, size in (
        _explode_leaves(indexed_vectors)
        .groupBy("leaf")
        .agg(F.count_distinct("vec_id"))
        .collect()
    ):
        leaf_sizes[leaf] = size
    return NeighbourIndex(
        indexed_vectors, forest, leaf_sizes, most_common.dimensions, k
    )


def calibrate_leaf_count(
    index: NeighbourIndex,
    queries: DataFrame,
    recall: float,
    sample_queries: int = CALIBRATION_QUERIES,
) -> int:
    """Return the number of leaves a sample of the queries must probe to reach ``recall`` against brute force."""
    sample = _sample_vectors(
        _filter_valid_vectors(queries, index.dimensions), sample_queries
    )
    if not len(sample):
        return 1
    query_ids = sample["vec_id"].to_numpy()
    query_vectors = _embeddings_to_matrix(sample["embedding"])
    k = index.k

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_indices, row_indices, scores = _find_top_k(
                query_ids,
                query_vectors,
                batch["vec_id"].to_numpy(),
                _embeddings_to_matrix(batch["embedding"]),
                k,
            )
            matches = {
                name: batch[name].take(row_indices) for name in ("vec_id", "leaves")
            }
            yield pa.record_batch({"query": query_indices, "score": scores, **matches})

    scored = index.rows.mapInArrow(
        search_brute_force, "query long, score double, vec_id long, leaves array<int>"
    )
    ground_truth = scored.withColumn("rank", _rank_by_score("query")).filter(
        F.col("rank") <= k
    )
    probes_needed = []
    for query_index, missing_neighbours in (
        ground_truth.groupBy("query").agg(F.collect_list("leaves")).collect()
    ):
        for n_probes, leaf in enumerate(
            index.forest.visits(query_vectors[query_index]), start=1
        ):
            probes_needed += [
                n_probes for leaves in missing_neighbours if leaf in leaves
            ]
            if not (
                missing_neighbours := [
                    leaves for leaves in missing_neighbours if leaf not in leaves
                ]
            ):
                break
    return int(np.quantile(probes_needed or [1], recall, method="higher"))


def search(
    index: NeighbourIndex,
    queries: DataFrame,
    min_probes: int,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Rank the rows in each query's first ``min_probes`` leaves, probing more if needed to get ``k`` candidates."""
    forest = index.forest
    leaf_sizes = index.leaf_sizes
    k = index.k

    @F.arrow_udf("array<int>")
    def select_probe_leaves(embeddings: pa.Array) -> pa.Array:
        probe_leaves = [
            list(_choose_leaves(forest, leaf_sizes, query, min_probes, k))
            for query in _embeddings_to_matrix(embeddings)
        ]
        return pa.array(probe_leaves, pa.list_(pa.int32()))

    query_leaves = (
        _filter_valid_vectors(queries, index.dimensions)
        .distinct()
        .withColumn("leaves", select_probe_leaves("embedding"))
    )
    probes = _explode_leaves(stage_dataframe(query_leaves, "query-leaves"))
    candidates = _explode_leaves(index.rows)
    n_tiles = F.ceil(F.count("*") / tile_rows)
    tile_counts = probes.groupBy("leaf").agg(n_tiles.alias("query_tiles"))
    tile_counts = stage_dataframe(
        tile_counts.join(
            candidates.groupBy("leaf").agg(n_tiles.alias("row_tiles")), "leaf"
        ),
        "leaf-tiles",
    )

    def group_by_tile(df: DataFrame, side: str, other_side: str):
        # Safe to broadcast: tile_counts has at most one row per leaf, and the sample size bounds the number of leaves.
        return (
            df.join(F.broadcast(tile_counts), "leaf")
            .withColumn(
                f"{side}_tile",
                F.pmod(F.xxhash64("vec_id", "embedding"), F.col(f"{side}_tiles")),
            )
            .withColumn(
                f"{other_side}_tile",
                F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_tiles") - 1)),
            )
            .select("leaf", "query_tile", "row_tile", "vec_id", "embedding")
            .groupBy("leaf", "query_tile", "row_tile")
        )

    def rerank(query_tile: pa.Table, candidate_tile: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_rerank(query_tile, candidate_tile, k)])

    return (
        group_by_tile(probes, "query", "row")
        .cogroup(group_by_tile(candidates, "row", "query"))
        .applyInArrow(rerank, _CANDIDATES_SCHEMA)
        .repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(
            partial(_merge_candidates, k), "query_id long, vec_id long, score double"
        )
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select("query_id", _rank_by_score("query_id").alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


def _filter_valid_vectors(
    vectors: DataFrame, dimensions: int | None = None
) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_vectors = (
        vectors.select(F.col("vec_id").cast("long"), "embedding")
        .dropna()
        .filter(is_finite & is_nonzero)
    )
    return (
        valid_vectors
        if dimensions is None
        else valid_vectors.filter(F.size("embedding") == dimensions)
    )


def _sample_vectors(vectors: DataFrame, max_rows: int) -> pa.Table:
    """Sample at most ``max_rows`` rows by hash. Prefiltering keeps the number of rows per task small."""
    sample_key = F.pmod(
        F.xxhash64("vec_id", "embedding"), F.lit(max(vectors.count(), 1))
    )
    sample = (
        vectors.filter(sample_key < 2 * max_rows)
        .orderBy(sample_key, "vec_id", "embedding")
        .limit(max_rows)
        .toArrow()
    )
    return (
        sample
        if len(sample)
        else vectors.orderBy(sample_key, "vec_id", "embedding")
        .limit(max_rows)
        .toArrow()
    )


def _explode_leaves(vectors: DataFrame) -> DataFrame:
    return vectors.select(F.explode("leaves").alias("leaf"), "vec_id", "embedding")


def _rank_by_score(query_column: str) -> Column:
    return F.row_number().over(
        Window.partitionBy(query_column).orderBy(F.desc("score"), "vec_id")
    )


def _embeddings_to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(embeddings).to_numpy().astype(np.float64)
    return values.reshape(len(embeddings), len(values) // max(len(embeddings), 1))


def _choose_leaves(
    forest: ProjectionForest,
    leaf_sizes: np.ndarray,
    query: np.ndarray,
    min_probes: int,
    k: int,
) -> Iterator[int]:
    # A tree's leaves are disjoint, so k + 1 rows from one tree guarantee k candidates other than the query itself.
    row_counts_by_tree = Counter()
    for n_probes, leaf in enumerate(forest.visits(query), start=1):
        yield leaf
        row_counts_by_tree[leaf // forest.leaves_per_tree] += leaf_sizes[leaf]
        if n_probes >= min_probes and max(row_counts_by_tree.values()) > k:
            return


def _find_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidate_ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> list[np.ndarray]:
    """Return the query indices, row indices and scores of each query's top ``k`` candidates."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    candidates_t = np.ascontiguousarray(candidates.T)
    shortlist_size = min(
        k + len(candidate_ids) - len(np.unique(candidate_ids)), len(candidate_ids)
    )
    for block in ragged.iter_batch_slices(
        np.full(len(queries) if len(candidate_ids) else 0, len(candidate_ids)),
        _SCORES_PER_BATCH,
    ):
        # Matrix multiplication rounding varies by position, so use it only to shortlist, with an error tolerance.
        is_not_self = query_ids[block, None] != candidate_ids
        approx_scores = np.where(is_not_self, queries[block] @ candidates_t, -np.inf)
        tolerance = (
            1e-12 * np.abs(queries[block]).sum(axis=1) * np.abs(candidates).max()
        )
        thresholds = (
            np.partition(approx_scores, -shortlist_size, axis=1)[:, -shortlist_size]
            - tolerance
        )
        query_indices, row_indices = np.nonzero(
            is_not_self & (approx_scores >= thresholds[:, None])
        )
        scores = sum(
            left[query_indices] * right[row_indices]
            for left, right in zip(queries[block].T, candidates_t)
        )
        top_k = _top_k_distinct_indices(
            query_indices, candidate_ids[row_indices], scores, k
        )
        results.append(
            (block.start + query_indices[top_k], row_indices[top_k], scores[top_k])
        )
    return [np.concatenate(column) for column in zip(*results)]


def _top_k_distinct_indices(
    query_ids: np.ndarray, candidate_ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top ``k`` distinct candidate ids, ordered by query."""
    order = np.lexsort([-scores, candidate_ids, query_ids])
    order = order[ragged.run_start_mask(query_ids[order], candidate_ids[order])]
    order = order[np.lexsort([-scores[order], query_ids[order]])]
    return order[
        np.arange(len(order))
        - ragged.run_start_indices(ragged.run_start_mask(query_ids[order]))
        < k
    ]


def _rerank(queries: pa.Table, candidates: pa.Table, k: int) -> pa.RecordBatch:
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    query_indices, row_indices, scores = _find_top_k(
        query_ids,
        _embeddings_to_matrix(queries["embedding"]),
        candidate_ids,
        _embeddings_to_matrix(candidates["embedding"]),
        k,
    )
    matches = pa.StructArray.from_arrays(
        [candidate_ids[row_indices], scores], ["vec_id", "score"]
    )
    offsets = np.searchsorted(query_indices, np.arange(len(query_ids) + 1))
    return pa.record_batch(
        {"query_id": query_ids, "found": ragged.to_lists(matches, offsets)}
    )


def _merge_candidates(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matches, row_indices = ragged.from_lists(batch["found"])
        query_ids = batch["query_id"].to_numpy()[row_indices]
        top_k = _top_k_distinct_indices(
            query_ids, matches["vec_id"], matches["score"], k
        )
        yield pa.record_batch({"query_id": query_ids, **matches}).take(top_k)
