"""A serializable representation of a fitted loan default model, with scoring and feature attribution."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lendframe.functions.batches import to_matrix
from lendframe.functions.numeric import sigmoid
from lendframe.models.forest import (
    Node,
    sum_leaf_values,
    leaves_of,
    compute_shapley_values,
)
from lendframe.operators.preprocessing import Preprocessor


class ModelInput(NamedTuple):
    """An input feature. ``weight`` is its coefficient after scaling (linear models) or its importance (trees)."""

    feature: str
    weight: float
    center: float = 0.0
    spread: float = 1.0
    train_mean: float = 0.0


@dataclass(frozen=True)
class Model:
    """A boosted tree model, or a logistic regression model if ``nodes`` is empty.

    Both take unscaled inputs. A logistic model applies its own scaling, so callers cannot accidentally omit it.
    """

    intercept: float
    inputs: tuple[ModelInput, ...]
    nodes: tuple[Node, ...] = ()

    @property
    def input_names(self) -> list[str]:
        return [term.feature for term in self.inputs]

    @property
    def tree_count(self) -> int:
        return len({node.tree_no for node in self.nodes})

    @property
    def base_log_odds(self) -> float:
        """The mean log-odds of the training rows."""
        if not self.nodes:
            return self.intercept + sum(
                term.weight * (term.train_mean - term.center) / term.spread
                for term in self.inputs
            )
        root_covers = {
            node.tree_no: node.cover for node in self.nodes if node.node_no == 0
        }
        leaves = [node for node in self.nodes if node.left_node < 0]
        return self.intercept + sum(
            leaf.leaf_value * leaf.cover / root_covers[leaf.tree_no] for leaf in leaves
        )

    def probability(self, features_col: str) -> Column:
        """Return the probability of default, given the name of the feature array column."""
        if not self.nodes:
            terms = [
                f"{term.weight!r}D * ({features_col}[{index}] - {term.center!r}D) / {term.spread!r}D"
                for index, term in enumerate(self.inputs)
                if term.weight
            ]
            return sigmoid(_balanced_sum_sql([f"{self.intercept!r}D", *terms]))

        leaves = leaves_of(self.nodes)
        num_features = len(self.inputs)

        @F.arrow_udf("double")
        def sum_of_leaves(rows: pa.Array) -> pa.Array:
            return pa.array(
                sum_leaf_values(leaves, to_matrix(rows, num_features).T.copy())
            )

        return sigmoid(self.intercept + sum_of_leaves(features_col))

    def explainer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function, for use in tasks, that maps rows to feature contributions relative to the base log-odds."""
        if self.nodes:
            leaves = leaves_of(self.nodes)
            return lambda rows: compute_shapley_values(leaves, rows.T.copy()).T
        weights, means, scales = np.array(
            [(term.weight, term.train_mean, term.spread) for term in self.inputs]
        ).T
        return lambda rows: weights * (rows - means) / scales

    def importances(self) -> list[tuple[str, float, float | None]]:
        """Return each feature's name, importance and normalized importance, in descending order of importance."""
        total = sum(abs(term.weight) for term in self.inputs)
        ranked = sorted(self.inputs, key=lambda term: -abs(term.weight))
        return [
            (
                term.feature,
                abs(term.weight),
                abs(term.weight) / total if total else None,
            )
            for term in ranked
        ]

    def to_document(self) -> dict[str, Any]:
        """Serialize the model to a JSON-compatible dict. Nodes use a columnar layout, which is far more compact."""
        return {
            "intercept": self.intercept,
            "inputs": [term._asdict() for term in self.inputs],
            "nodes": {
                field: [getattr(node, field) for node in self.nodes]
                for field in Node._fields
            },
        }

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> "Model":
        """Deserialize a model from the output of ``to_document``."""
        nodes = map(Node, *(document["nodes"][field] for field in Node._fields))
        return cls(
            document["intercept"],
            tuple(ModelInput(**entry) for entry in document["inputs"]),
            tuple(nodes),
        )


@dataclass(frozen=True)
class Deployment:
    """A registered model version, ready for scoring. Exported versions do not include the training preprocessor."""

    version: str
    name: str
    threshold: float
    model: Model
    preprocessor: Preprocessor | None = None


def _balanced_sum_sql(terms: list[str]) -> str:
    """Build SQL that sums the terms as a balanced tree; chaining thousands would overflow the planner's stack."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"
        if mid
        else terms[0]
    )
