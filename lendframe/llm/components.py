"""Distributed connected components using iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendframe.llm.documents import stage_dataframe


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its component ``label`` for an edge list with columns ``a``, ``b``, ignoring self-loops.

    Each iteration relabels every node to the lowest-hashing node among itself and its neighbours, then drops the
    resulting self-loops. Reseeding the hash each iteration roughly halves even a long chain, so the iteration count is
    logarithmic in the component size. High-degree nodes are not a bottleneck: minima are partially aggregated before
    the shuffle, and the joins read materialized tables, whose skewed partitions AQE splits.
    """
    label_maps = []
    edges = stage_dataframe(_normalize_edges(edges), "links")
    while not label_maps or not edges.isEmpty():
        endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
        hash_a, hash_b = (
            F.xxhash64(F.lit(len(label_maps)), column) for column in ("a", "b")
        )
        min_hash_node = F.min_by(
            F.when(hash_a < hash_b, F.col("a")).otherwise(F.col("b")),
            F.least(hash_a, hash_b),
        )
        label_map = stage_dataframe(
            endpoints.groupBy("node").agg(min_hash_node.alias("label")), "contraction"
        )
        label_maps.append(label_map)
        edges = stage_dataframe(
            _normalize_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", label_map), "b", label_map)
            ),
            "links",
        )

    labels = label_maps.pop()
    while label_maps:
        labels = _relabel_nodes(label_maps.pop(), "label", labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _relabel_nodes(frame: DataFrame, column: str, label_map: DataFrame) -> DataFrame:
    joined = frame.join(
        label_map.select(F.col("node").alias(column), F.col("label").alias("new_name")),
        column,
        "left",
    )
    return joined.withColumn(column, F.coalesce("new_name", column)).select(
        frame.columns
    )
