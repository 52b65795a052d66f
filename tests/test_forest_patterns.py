"""Tests that Shapley values looked up by decision pattern match those computed row by row."""

import random

import numpy as np
import pytest

from lendframe.models import forest
from tests.test_models import NUM_FEATURES, random_tree


def test_leaf_contributions_are_computed_per_pattern_not_per_row(monkeypatch):
    rng = random.Random(11)
    leaves = forest.leaves_of(
        node for tree_no in range(12) for node in random_tree(rng, tree_no).values()
    )
    columns = (
        np.random.default_rng(2).integers(5, size=(NUM_FEATURES, 1000)).astype(float)
    )
    per_row_values = np.hstack(
        [forest.compute_shapley_values(leaves, columns[:, [row]]) for row in range(20)]
    )

    original_effects = forest._effects
    batch_sizes = []
    monkeypatch.setattr(
        forest,
        "_effects",
        lambda *args: batch_sizes.append(args[1].shape[1]) or original_effects(*args),
    )
    assert forest.compute_shapley_values(leaves, columns)[:, :20] == pytest.approx(
        per_row_values, abs=1e-14
    )
    assert max(batch_sizes) <= 2**NUM_FEATURES
