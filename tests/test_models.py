"""Tests for tree Shapley values against a brute-force reference, and for early stopping."""

import itertools
import math
import random
from dataclasses import replace

import numpy as np
import pytest
from lendframe.models import boosting
from lendframe.models.forest import (
    Node,
    sum_leaf_values,
    leaves_of,
    compute_shapley_values,
)

NUM_FEATURES = 6
ROWS_DDL = "loan_id bigint, is_default boolean, unscaled array<double>"


def random_tree(rng, tree_no):
    """Generate an unbalanced tree that may split on a feature more than once along a path, or be a single leaf."""
    nodes, stack = [], [(0, 4096, 0)]
    node_counter = itertools.count(1)
    while stack:
        node_no, cover, depth = stack.pop()
        if depth == 7 or cover < 2 or rng.random() < 0.2:
            nodes.append(
                Node(tree_no, node_no, 0, 0.0, -1, -1, rng.uniform(-1, 1), cover)
            )
            continue
        left = next(node_counter)
        right = next(node_counter)
        left_cover = rng.randint(1, cover - 1)
        nodes.append(
            Node(
                tree_no,
                node_no,
                rng.randint(1, NUM_FEATURES),
                rng.randint(0, 3),
                left,
                right,
                0.0,
                cover,
            )
        )
        stack += [(left, left_cover, depth + 1), (right, cover - left_cover, depth + 1)]
    return {node.node_no: node for node in nodes}


def expected_value(tree, row, known_features, node_no=0):
    node = tree[node_no]
    if node.left_node < 0:
        return node.leaf_value
    if node.feature_index - 1 in known_features:
        goes_left = row[node.feature_index - 1] <= node.split_value
        return expected_value(
            tree, row, known_features, node.left_node if goes_left else node.right_node
        )
    children = (node.left_node, node.right_node)
    return (
        sum(
            tree[child].cover * expected_value(tree, row, known_features, child)
            for child in children
        )
        / node.cover
    )


def test_shapley_values_match_mean_contribution_over_all_feature_permutations():
    rng = random.Random(11)
    trees = [random_tree(rng, tree_no) for tree_no in range(12)]
    assert min(map(len, trees)) == 1
    leaves = leaves_of(node for tree in trees for node in tree.values())
    rows = np.array(
        [[rng.randint(0, 4) for _ in range(NUM_FEATURES)] for _ in range(5)],
        dtype=float,
    )
    subsets = [
        frozenset(subset)
        for size in range(NUM_FEATURES + 1)
        for subset in itertools.combinations(range(NUM_FEATURES), size)
    ]
    for row, leaf_sum, actual in zip(
        rows,
        sum_leaf_values(leaves, rows.T),
        compute_shapley_values(leaves, rows.T).T,
        strict=True,
    ):
        subset_values = {
            subset: sum(expected_value(tree, row, subset) for tree in trees)
            for subset in subsets
        }
        expected = np.zeros(NUM_FEATURES)
        for order in itertools.permutations(range(NUM_FEATURES)):
            for position, feature in enumerate(order):
                expected[feature] += (
                    subset_values[frozenset(order[: position + 1])]
                    - subset_values[frozenset(order[:position])]
                )
        assert actual == pytest.approx(
            expected / math.factorial(NUM_FEATURES), abs=1e-12
        )
        assert leaf_sum == pytest.approx(subset_values[subsets[-1]])


def get_weights(model):
    return np.array([term.weight for term in model.inputs])


@pytest.mark.parametrize(
    ("losses", "stop"),
    [
        ([5, 4, 3], None),
        ([5, 6, 4, 6, 3], None),
        ([5, 4, 4, 4, 1], 4),
        ([5, 4.99999, 4.99998], 3),
    ],
)
def test_early_stopping_respects_patience(losses, stop):
    assert boosting.find_early_stopping_round(losses, patience=2) == stop
