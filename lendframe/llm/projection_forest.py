"""Random-projection trees for maximum inner product search, with best-first leaf traversal."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from lendframe.llm import ragged

_SPLIT_ITERATIONS = 2


@dataclass(frozen=True)
class ProjectionForest:
    """Complete binary trees. Node ``n`` has children ``2n`` and ``2n + 1``, and leaves are numbered across trees.

    Vectors are scaled into the unit ball and lifted onto the sphere with an extra coordinate, which is 0 for queries.
    This reduces maximum inner product to minimum distance, which the split hyperplanes can bound.
    """

    normals: np.ndarray
    thresholds: np.ndarray
    largest_norm: float

    @property
    def leaves_per_tree(self) -> int:
        return self.thresholds.shape[1]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        points = _lift_to_unit_sphere(vectors, self.largest_norm)
        leaves = []
        for tree, (normals, thresholds) in enumerate(
            zip(self.normals, self.thresholds)
        ):
            nodes = np.ones(len(points), np.int32)
            for _ in range(self.leaves_per_tree.bit_length() - 1):
                nodes = 2 * nodes + (
                    _project_points(points, normals[nodes]) > thresholds[nodes]
                )
            leaves.append(nodes + (tree - 1) * self.leaves_per_tree)
        return np.column_stack(leaves)

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-first order, using one priority queue for the unexplored branches of all trees.

        A branch's cost is the sum of squared distances from the query to the hyperplanes crossed to reach it.
        """
        point = np.append(query / np.linalg.norm(query), 0)
        first_leaf = self.leaves_per_tree
        queue = [(0.0, tree, 1) for tree in range(len(self.normals))]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < first_leaf:
                margin = float(
                    self.normals[tree, node] @ point - self.thresholds[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield node + (tree - 1) * first_leaf


def fit_forest(
    sample: np.ndarray, n_trees: int, depth: int, seed: int
) -> ProjectionForest:
    """Fit a forest by repeated median splits of the sample, along random directions refined towards its clusters."""
    rng = np.random.default_rng(seed)
    largest_norm = float(np.linalg.norm(sample, axis=1).max())
    points = _lift_to_unit_sphere(sample, largest_norm)
    normals = rng.standard_normal((n_trees, 2**depth, points.shape[1]))
    normals /= np.linalg.norm(normals, axis=2, keepdims=True)
    thresholds = np.zeros((n_trees, 2**depth))
    for tree in range(n_trees):
        nodes = np.ones(len(points), np.int64)
        for _ in range(depth):
            order = np.argsort(nodes, kind="stable")
            for run in ragged.iter_run_slices(ragged.run_start_mask(nodes[order])):
                point_indices = order[run]
                node = nodes[order[run.start]]
                normals[tree, node], thresholds[tree, node] = _fit_split_hyperplane(
                    points[point_indices], normals[tree, node]
                )
            nodes = 2 * nodes + (
                _project_points(points, normals[tree, nodes]) > thresholds[tree, nodes]
            )
    return ProjectionForest(normals, thresholds, largest_norm)


def _fit_split_hyperplane(
    points: np.ndarray, normal: np.ndarray
) -> tuple[np.ndarray, float]:
    """Iteratively align the normal with the two halves' centroid difference; return it and the median projection."""
    for _ in range(_SPLIT_ITERATIONS):
        projections = _project_points(points, normal)
        is_above_median = projections > np.median(projections)
        if is_above_median.any():
            centroid_diff = points[is_above_median].mean(axis=0) - points[
                ~is_above_median
            ].mean(axis=0)
            normal = (
                centroid_diff / length
                if (length := np.linalg.norm(centroid_diff))
                else normal
            )
    return normal, float(np.median(_project_points(points, normal)))


def _project_points(points: np.ndarray, normals: np.ndarray) -> np.ndarray:
    """Compute dot products row by row so that a vector's path through a tree does not depend on its batch."""
    return (points * normals).sum(axis=1)


def _lift_to_unit_sphere(vectors: np.ndarray, largest_norm: float) -> np.ndarray:
    scaled = vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), largest_norm
    )
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))]
    )
