"""Cluster paintings by composition: the proportion of their detected objects in each class."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artloom.operators.tasks import append_columns
from artloom.paintings.features import (
    index_classes,
    sparse_counts,
    with_sparse_features,
)
from artloom.sources.tables import materialize

CONVERGENCE_THRESHOLD = 0.97
MAX_REFINEMENTS = 100


class CompositionClusters(NamedTuple):
    """``members`` holds each painting's cluster and squared distance to its mean; ``clusters`` holds sizes and means.

    Each mean includes only the classes that occur in its cluster.
    """

    members: DataFrame
    clusters: DataFrame


def cluster_compositions(
    paintings: DataFrame, detections: DataFrame, k: int = 8, seed: int = 42
) -> CompositionClusters:
    """Group the paintings that have boxes into ``k`` non-empty clusters by each class's share of their boxes.

    Most paintings share a few compositions, so k-means runs on the distinct compositions, weighted by frequency.
    Fewer than ``k`` clusters are returned only if there are fewer than ``k`` distinct compositions.
    """
    matched_detections = detections.join(paintings, "image_id", "left_semi")
    classes = materialize(index_classes(matched_detections), "classes")
    compositions = sparse_counts(matched_detections, classes).selectExpr(
        "image_id",
        "boxes",
        "counts.number AS numbers",
        "transform(counts.n, n -> n / boxes) AS shares",
    )
    compositions = materialize(compositions, "compositions")
    num_classes = classes.count()
    weighted = compositions.groupBy("numbers", "shares").agg(
        F.expr("double(count(*)) AS weight")
    )
    weighted = with_sparse_features(
        weighted, num_classes, F.col("numbers"), F.col("shares")
    )

    centroids = np.array([row.features.toArray() for row in weighted.take(k + 1)])
    k = min(k, len(centroids))
    if len(centroids) > k > 1:
        centroids = np.array(
            KMeans(k=k, weightCol="weight", seed=seed, tol=0.01)
            .fit(weighted)
            .clusterCenters()
        )
    centroids, means, sizes = _refine_centroids(
        weighted.drop("features"), np.atleast_2d(centroids)[:k], k
    )

    cluster_idx, class_idx = np.nonzero(means)
    entries = {
        "cluster": cluster_idx.astype(np.int32),
        "paintings": sizes[cluster_idx],
        "number": class_idx,
    }
    entries = paintings.sparkSession.createDataFrame(
        pa.table(entries | {"share": means[cluster_idx, class_idx]})
    )
    mean_shares = F.expr(
        "map_from_entries(collect_list((class_name, share))) AS mean_shares"
    )
    return CompositionClusters(
        _assign_clusters(compositions, centroids, means).select(
            "image_id", "boxes", "cluster", "distance"
        ),
        entries.join(classes, "number")
        .groupBy("cluster", "paintings")
        .agg(mean_shares),
    )


def _refine_centroids(
    compositions: DataFrame, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return centroids, means and sizes of ``k`` clusters in which nearly every painting is nearest to its own mean.

    K-means guarantees neither ``k`` non-empty clusters nor convergence. Each pass both counts the paintings that would
    be reassigned and computes the updated means. A missing cluster is seeded with the composition farthest from its
    nearest mean.
    """
    means, sizes = centroids, np.zeros(0, np.int64)
    for _ in range(MAX_REFINEMENTS):
        assignments = _assign_clusters(compositions, centroids, means)
        totals = _aggregate_cluster_totals(assignments, means.shape)
        if (
            len(sizes) == k
            and totals[:, -2].sum() <= (1 - CONVERGENCE_THRESHOLD) * sizes.sum()
        ):
            return centroids, means, sizes
        is_nonempty = totals[:, -1] > 0
        centroids = means[is_nonempty]
        sizes = totals[is_nonempty, -1].astype(np.int64)
        means = totals[is_nonempty, :-2] / sizes[:, None]
        if len(means) < k:
            farthest = (
                _assign_clusters(compositions, centroids, means)
                .orderBy(F.desc("least_distance"))
                .first()
            )
            means = np.vstack(
                [means, np.bincount(farthest.numbers, farthest.shares, means.shape[1])]
            )
    raise RuntimeError(f"The clusters did not settle in {MAX_REFINEMENTS} steps.")


def _aggregate_cluster_totals(
    assignments: DataFrame, shape: tuple[int, int]
) -> np.ndarray:
    """Return a row per nearest mean: each class's weighted share sum, then the reassigned and total painting counts."""
    terms = "arrays_zip(concat(numbers, array(-2, -1)), concat(shares, array(double(distance > least_distance), 1D)))"
    exploded = assignments.selectExpr(
        "nearest", "weight", f"inline({terms}) AS (number, term)"
    )
    sums = (
        exploded.groupBy("nearest", "number")
        .agg(F.expr("sum(weight * term) AS total"))
        .toArrow()
    )
    totals = np.zeros((shape[0], shape[1] + 2))
    totals[sums["nearest"].to_numpy(), sums["number"].to_numpy()] = sums[
        "total"
    ].to_numpy()
    return totals


def _assign_clusters(
    df: DataFrame, centroids: np.ndarray, means: np.ndarray
) -> DataFrame:
    """Add the nearest centroid's ``cluster``, ``distance`` to its mean, and the ``nearest`` mean with its distance."""

    def assign_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        cluster = _squared_distances(batch, centroids).argmin(axis=0)
        distances = _squared_distances(batch, means)
        assigned_distance = distances[cluster, np.arange(len(batch))]
        nearest = distances.argmin(axis=0)
        return [
            cluster.astype(np.int32),
            assigned_distance,
            nearest.astype(np.int32),
            distances.min(axis=0),
        ]

    return append_columns(
        df,
        assign_batch,
        "cluster int, distance double, nearest int, least_distance double",
    )


def _squared_distances(compositions: pa.RecordBatch, points: np.ndarray) -> np.ndarray:
    """Compute the squared distance from every sparse composition to each of the dense ``points``."""
    class_idx, shares = (
        compositions[name].flatten().to_numpy() for name in ("numbers", "shares")
    )
    row_idx = np.repeat(
        np.arange(len(compositions)), compositions["numbers"].value_lengths()
    )
    distances = [
        point @ point + np.bincount(row_idx, shares * (shares - 2 * point[class_idx]))
        for point in points
    ]
    return np.maximum(distances, 0)
