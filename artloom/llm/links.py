"""Aggregate links between blocks of rows into link counts and connected components, without emitting a row per pair."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artloom.operators.components import (
    connected_components,
    local_connected_components,
)
from artloom.operators.skew import skew_join
from artloom.sources.tables import materialize

LINK_SUMMARY_SCHEMA = "node bigint, n_links bigint, anchor bigint"


def assign_node_ids(duplicate_groups: DataFrame, purpose: str) -> DataFrame:
    """Materialize groups of identical rows with a surrogate key, ``node``. Unlike source ids, it is always unique."""
    return materialize(
        duplicate_groups.withColumn("node", F.monotonically_increasing_id()), purpose
    )


def summarize_links(
    left: np.ndarray, right: np.ndarray, nodes: np.ndarray, row_counts: np.ndarray
) -> pa.RecordBatch:
    """Return one row per linked node, with the number of rows it links to and the smallest node in its component.

    Link ``i`` connects ``nodes[left[i]]`` and ``nodes[right[i]]``. Each node represents ``row_counts`` identical rows.
    """
    unique_nodes, node_indices = np.unique(nodes, return_inverse=True)
    src, dst = node_indices[left], node_indices[right]
    link_counts = np.bincount(src, row_counts[right], len(unique_nodes)) + np.bincount(
        dst, row_counts[left], len(unique_nodes)
    )
    component_roots = unique_nodes[
        local_connected_components(len(unique_nodes), src, dst)
    ]
    is_linked = link_counts > 0
    return pa.record_batch(
        {
            "node": unique_nodes[is_linked],
            "n_links": link_counts[is_linked].astype(np.int64),
            "anchor": component_roots[is_linked],
        }
    )


def resolve_links(duplicate_groups: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``leader`` to groups of identical rows with ``node``, ``copies`` and ``first`` columns.

    ``summaries`` must come from ``summarize_links`` and cover every link exactly once. A row's own duplicates also
    count as links. ``leader`` is the smallest ``first`` row in the connected component.
    """
    summaries = materialize(summaries, "links")
    link_counts = summaries.groupBy("node").agg(F.sum("n_links").alias("outside"))
    components = connected_components(summaries.selectExpr("node AS a", "anchor AS b"))
    members = materialize(
        link_counts.join(components, "node").join(
            duplicate_groups.select("node", "first"), "node"
        ),
        "linked-classes",
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    return (
        duplicate_groups.join(
            skew_join(members.drop("first"), representatives, "component"),
            "node",
            "left",
        )
        .withColumn("n_links", F.expr("copies - 1 + coalesce(outside, 0)"))
        .withColumn("leader", F.coalesce("leader", "first"))
        .drop("outside", "component")
    )
