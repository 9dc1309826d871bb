"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artloom.operators.skew import skew_join
from artloom.sources.tables import empty_table, materialize

ORDERED_PASSES = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node connected to it.

    The endpoint columns ``a`` and ``b`` must have the same orderable type. Each pass merges every node into its first
    neighbour using a partial aggregate and two joins, so a high-degree node's edges are never collected in one task.
    The initial passes order nodes by value, which collapses stars and cliques immediately. Later passes order them by
    a fresh hash, which shrinks any graph, including long chains, by a constant factor. Isolated nodes are omitted,
    and edges with a null endpoint are ignored.
    """
    merges = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        merges.append(_choose_merge_targets(edges, len(merges)))
        for src, dst in ("ab", "ba"):
            edges = skew_join(edges, merges[-1].toDF(src, "target"), src).select(
                F.col("target").alias(src), dst
            )
        edges = _deduplicate_edges(edges)
    if not merges:
        return empty_table(edges.sparkSession, edges.schema).toDF("node", "component")

    labels = merges.pop().toDF("node", "component")
    for targets in reversed(merges):
        propagated = skew_join(
            targets, labels.toDF("target", "component"), "target", "left"
        )
        labels = materialize(
            propagated.selectExpr("node", "coalesce(component, target) AS component"),
            "components",
        )
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return skew_join(labels, min_nodes, "component").selectExpr(
        "node", "smallest AS component"
    )


def local_connected_components(
    num_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with the smallest node in their component, given edges ``a``-``b``."""
    labels = np.arange(num_nodes)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, compressed := labels[labels]):
            labels = compressed
        unmerged = labels[a] != labels[b]
        a, b = labels[a[unmerged]], labels[b[unmerged]]
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct(),
        "edges",
    )


def _choose_merge_targets(edges: DataFrame, pass_index: int) -> DataFrame:
    def sort_key(node: str) -> str:
        return (
            node if pass_index < ORDERED_PASSES else f"xxhash64({node}, {pass_index})"
        )

    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"if({sort_key('a')} < {sort_key('b')}, a, b) AS target",
    )
    return materialize(
        candidates.groupBy("node").agg(
            F.expr(f"min_by(target, {sort_key('target')}) AS target")
        ),
        "merges",
    )
