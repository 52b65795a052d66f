"""Represent boosted trees as a list of leaves for batch scoring and feature attribution.

Hundreds of trees would produce an expression far too large for Spark to compile, so this runs in NumPy inside tasks.
``columns`` is always a feature-major batch, with one array of values per model input.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

_MAX_CACHED_CONDITIONS = 2048


class Node(NamedTuple):
    """A tree node. Rows go left if feature ``feature_index`` (1-based) <= ``split_value``. A leaf's children are -1."""

    tree_no: int
    node_no: int
    feature_index: int
    split_value: float
    left_node: int
    right_node: int
    leaf_value: float
    cover: int


class Leaf(NamedTuple):
    """Matches rows with ``low < x <= high`` on all ``inputs``; ``shares`` holds each condition's training pass rate."""

    value: float
    inputs: np.ndarray
    low: np.ndarray
    high: np.ndarray
    shares: np.ndarray


def leaves_of(nodes: Iterable[Node]) -> list[Leaf]:
    """Return every leaf with the split conditions on its path, merged per feature."""
    nodes_by_id = {(node.tree_no, node.node_no): node for node in nodes}
    leaves = []
    stack = [(node, {}) for node in nodes_by_id.values() if node.node_no == 0]
    while stack:
        node, conditions = stack.pop()
        if node.left_node < 0:
            bounds = (
                np.array(list(conditions.values())).reshape(-1, 3, 1).swapaxes(0, 1)
            )
            leaves.append(
                Leaf(node.leaf_value, np.array(list(conditions), dtype=int), *bounds)
            )
            continue
        low, high, cover_fraction = conditions.get(
            node.feature_index - 1, (-np.inf, np.inf, 1.0)
        )
        for child_no, interval in (
            (node.left_node, (low, min(high, node.split_value))),
            (node.right_node, (max(low, node.split_value), high)),
        ):
            child = nodes_by_id[node.tree_no, child_no]
            stack.append(
                (
                    child,
                    conditions
                    | {
                        node.feature_index
                        - 1: (*interval, cover_fraction * child.cover / node.cover)
                    },
                )
            )
    return leaves


def _iter_leaf_masks(
    leaves: list[Leaf], columns: np.ndarray
) -> Iterator[tuple[Leaf, np.ndarray]]:
    """Yield each leaf with one row mask per condition. Masks are cached because leaves share most conditions."""

    @lru_cache(maxsize=_MAX_CACHED_CONDITIONS)
    def is_in_range(column: int, low: float, high: float) -> np.ndarray:
        return (columns[column] > low) & (columns[column] <= high)

    for leaf in leaves:
        masks = list(
            map(
                is_in_range,
                leaf.inputs.tolist(),
                leaf.low.ravel().tolist(),
                leaf.high.ravel().tolist(),
            )
        )
        yield leaf, np.array(masks, bool).reshape(len(masks), columns.shape[1])


def sum_leaf_values(leaves: list[Leaf], columns: np.ndarray) -> np.ndarray:
    """Sum the values of the leaves that each row reaches."""
    return sum(
        leaf.value * passes.all(axis=0)
        for leaf, passes in _iter_leaf_masks(leaves, columns)
    )


def compute_shapley_values(leaves: list[Leaf], columns: np.ndarray) -> np.ndarray:
    """Compute each feature's exact Shapley contribution to each row's sum of leaf values.

    A leaf's expected output is a product with one factor per feature: a pass/fail indicator if the feature is known,
    and its training pass rate otherwise. If every feature is known with probability t, a feature's Shapley value is
    its marginal effect integrated over t from 0 to 1 (Owen, 1972). That effect is a polynomial in t, so Gauss-Legendre
    quadrature is exact. It depends only on which conditions a row satisfies, so when there are fewer pass/fail patterns
    than rows, it is computed once per pattern and looked up.
    """
    points, weights = np.polynomial.legendre.leggauss(
        max(len(leaf.inputs) for leaf in leaves) // 2 + 1
    )
    shapley_values = np.zeros(columns.shape)
    for leaf, passes in _iter_leaf_masks(leaves, columns):
        num_conditions, num_rows = passes.shape
        if 2**num_conditions < num_rows:
            all_patterns = np.arange(
                2**num_conditions, dtype=np.min_scalar_type(2**num_conditions - 1)
            )
            bits = (1 << np.arange(num_conditions)[:, None]).astype(all_patterns.dtype)
            row_patterns = (passes.view(np.uint8) * bits).sum(axis=0, dtype=bits.dtype)
            effects = _effects(leaf, all_patterns & bits > 0, points, weights).take(
                row_patterns, axis=1, mode="clip"
            )
        else:
            effects = _effects(leaf, passes, points, weights)
        for column, effect in zip(leaf.inputs, effects):
            shapley_values[column] += effect
    return shapley_values


def _effects(
    leaf: Leaf, passes: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    delta, integral = passes - leaf.shares, 0
    for probability, weight in zip((points + 1) / 2, weights / 2, strict=True):
        factors = leaf.shares + probability * delta
        integral += leaf.value * weight * factors.prod(axis=0) / factors
    return delta * integral
