"""K-means cells: fit centroids with Spark, assign vectors to cells, and select the cells to probe for a query."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artloom.operators.tasks import append_columns, slice_batches, map_batches
from artloom.operators.vector_block import to_matrix

# An index's centroids are broadcast, so their total size is capped regardless of the number of vectors.
MAX_CENTROID_BYTES = 128 << 20

_DISTANCES_PER_BATCH = 1 << 20
_LOWER_BOUNDS_PER_STEP = 1 << 17
_SEED_BATCH_SIZE = 2048
_FIXED_POINT_STEPS = 1 << 20
# Tolerances relative to the squared norms involved: distances within _TIE are treated as equal, and _MARGIN covers
# both that tolerance and all rounding error.
_TIE, _MARGIN = 1e-12, 1e-10


@dataclass(frozen=True)
class Cells:
    """Per-cell centroid, member count, radius (distance from the centroid to the farthest member) and segment.

    A *segment* is a contiguous range of cells fitted together. Each vector belongs to the nearest cell in its segment.
    """

    centres: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    segments: np.ndarray

    @classmethod
    def measure(cls, centroids: np.ndarray, assignments: DataFrame) -> "Cells":
        """Compute the cell sizes and radii of a single segment from the output of ``assign_cells``."""
        sizes = np.zeros(len(centroids), np.int64)
        radii = np.zeros(len(centroids))
        for cell, size, radius in (
            assignments.groupBy("cell").agg(F.count("*"), F.max("radius")).collect()
        ):
            sizes[cell], radii[cell] = size, radius
        return cls(centroids, sizes, radii, np.zeros(len(centroids), np.int64))

    def __len__(self) -> int:
        return len(self.sizes)

    def followed_by(self, other: "Cells") -> "Cells":
        """Return a copy with the segments of ``other`` appended, continuing the cell and segment numbering."""
        return Cells(
            np.concatenate([self.centres, other.centres]),
            np.append(self.sizes, other.sizes),
            np.append(self.radii, other.radii),
            np.append(self.segments, self.segments[-1] + 1 + other.segments),
        )

    @property
    def runs(self) -> list[slice]:
        """The slice of cell indices for each segment."""
        starts = np.unique(self.segments, return_index=True)[1]
        return [slice(*bounds) for bounds in pairwise([*starts, len(self)])]

    def home(self, queries: np.ndarray, min_members: int) -> np.ndarray:
        """Return each query's nearest cell with at least ``min_members`` members, falling back to the largest cells."""
        eligible = np.flatnonzero(self.sizes >= min(min_members, self.sizes.max()))
        return eligible[_nearest_centroids(queries, self.centres[eligible])]

    def places(self, queries: np.ndarray, cell_ids: np.ndarray) -> np.ndarray:
        """Return the 0-based rank of each query's entry in ``cell_ids``, by centroid distance within its segment."""
        sq_dists = _squared_distances(queries, self.centres).astype(np.float32)
        is_nearer = sq_dists < sq_dists[np.arange(len(cell_ids)), cell_ids, None]
        return (is_nearer & (self.segments == self.segments[cell_ids, None])).sum(
            axis=1
        )

    def nearest(
        self, queries: np.ndarray, probes: int | Sequence[int], min_members: int
    ) -> np.ndarray:
        """Return a queries x cells mask of the ``probes`` nearest cells in each segment.

        More cells are selected if that many could contain fewer than ``min_members`` members.
        """
        sq_dists = _squared_distances(queries, self.centres).astype(np.float32)
        segments = self.runs
        probed = np.zeros(sq_dists.shape, bool)
        for segment, num_probes in zip(
            segments, np.broadcast_to(probes, len(segments))
        ):
            min_probes = 1 + np.searchsorted(
                np.sort(self.sizes[segment]).cumsum(), min_members
            )
            kth = min(max(num_probes, min_probes), segment.stop - segment.start) - 1
            probed[:, segment] = (
                sq_dists[:, segment]
                <= np.partition(sq_dists[:, segment], kth)[:, kth, None]
            )
        return probed

    def floors(self, queries: np.ndarray) -> np.ndarray:
        """Return a lower bound on the Euclidean distance from each query to the members of each cell.

        The bound is the larger of the distances to the cell's bounding ball and to the bisecting hyperplane between
        the cell's centroid and the query's nearest centroid in the same segment (Lu, Shen, Chen and Ooi, 2012).
        """
        bounds = np.empty((len(queries), len(self)))
        batch_size = max(16, _LOWER_BOUNDS_PER_STEP // max(len(self), 1))
        for i in range(0, len(queries), batch_size):
            bounds[i : i + batch_size] = self._floors(queries[i : i + batch_size])
        return bounds

    def within(self, queries: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Return a queries x cells mask of cells that may contain a vector within each query's Euclidean ``radius``."""
        return (self.floors(queries) <= radius[:, None]) & (self.sizes > 0)

    def _floors(self, queries: np.ndarray) -> np.ndarray:
        sq_dists = _squared_distances(queries, self.centres)
        extents = np.linalg.norm(self.centres, axis=1) + self.radii
        margin = (
            _MARGIN
            * np.square(
                np.linalg.norm(queries.astype(float), axis=1)[:, None] + extents
            )
            + 1e-300
        )
        bounds = np.sqrt(np.maximum(sq_dists - margin, 0)) - self.radii
        for segment in self.runs:
            closest, inverse = np.unique(
                sq_dists[:, segment].argmin(axis=1), return_inverse=True
            )
            centroid_sq_dists = (
                _squared_distances(
                    self.centres[segment][closest], self.centres[segment]
                )[inverse]
                + margin[:, segment]
            )
            excess = (
                sq_dists[:, segment]
                - sq_dists[:, segment].min(axis=1, keepdims=True)
                - margin[:, segment]
            )
            np.maximum(
                bounds[:, segment],
                excess / (2 * np.sqrt(centroid_sq_dists)),
                out=bounds[:, segment],
            )
        return np.maximum(bounds, 0, out=bounds)


def max_batch_rows(centroids: np.ndarray) -> int:
    """Return the maximum number of vectors to compare against all ``centroids`` in one batch."""
    return max(16, _DISTANCES_PER_BATCH // max(len(centroids), 256))


def choose_cell_count(
    num_rows: int, dimensions: int, existing_cells: Cells | None = None
) -> int:
    """Choose the cell count for a segment of ``num_rows`` vectors, so an index of n has about sqrt(n) per cell.

    This holds regardless of how the index grew. A segment uses at most half of the ``MAX_CENTROID_BYTES`` budget that
    remains after ``existing_cells``.
    """
    indexed_rows, used_cells = (
        (int(existing_cells.sizes.sum()), len(existing_cells))
        if existing_cells
        else (0, 0)
    )
    max_cells = (MAX_CENTROID_BYTES // (8 * max(dimensions, 1)) - used_cells) // 2
    return max(
        1, min(round(num_rows / math.sqrt(max(indexed_rows + num_rows, 1))), max_cells)
    )


def fit_centroids(
    vectors: DataFrame, lloyd_steps: int, existing_cells: Cells | None = None
) -> np.ndarray:
    """Fit up to ``choose_cell_count`` centroids to distinct rows with an ``embedding``, ordered by locality.

    Lloyd's algorithm is seeded from a hash-based sample and runs over every row. Its integer sums are independent of
    addition order, so the centroids do not depend on partitioning. An empty table yields no centroids.
    """
    max_abs_expr = "max(greatest(array_max(embedding), -array_min(embedding)))"
    num_rows, dimensions, max_abs = vectors.selectExpr(
        "count(*)", "max(size(embedding))", max_abs_expr
    ).first()
    if not num_rows:
        return np.zeros((0, 0))
    num_cells = choose_cell_count(num_rows, dimensions, existing_cells)
    sample_key = F.shiftrightunsigned(F.xxhash64(*vectors.columns), 11) / 2.0**53
    sample = (
        vectors.filter(sample_key < (5 * num_cells + 100) / num_rows)
        .orderBy(sample_key)
        .limit(4 * num_cells)
        .select("embedding")
    )
    seeds = to_matrix(sample.toArrow()["embedding"])
    seeds = seeds[np.sort(np.unique(seeds, axis=0, return_index=True)[1])]
    centroids = (
        seeds[:num_cells] if lloyd_steps else _select_farthest_seeds(seeds, num_cells)
    ).astype(np.float64)
    for _ in range(lloyd_steps if len(centroids) > 1 else 0):
        centroids = _compute_cell_means(
            vectors.select("embedding"), centroids, max_abs / _FIXED_POINT_STEPS
        )
    return centroids[_order_by_locality(centroids)]


def assign_cells(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the nearest centroid to each ``embedding`` as ``cell``, and the distance to it as ``radius``."""
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)

    def assign_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        points = to_matrix(batch["embedding"])
        cell_ids = _nearest_centroids(points, centroids_bc.value)
        return [
            cell_ids.astype(np.int32),
            np.linalg.norm(points - centroids_bc.value[cell_ids], axis=1),
        ]

    return append_columns(
        vectors, assign_batch, "cell int, radius double", max_batch_rows(centroids)
    )


def _compute_cell_means(
    embeddings: DataFrame, centroids: np.ndarray, scale: float
) -> np.ndarray:
    centroids_bc = embeddings.sparkSession.sparkContext.broadcast(centroids)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.pad(np.zeros(centroids_bc.value.shape, np.int64), ((0, 0), (0, 1)))
        for batch in slice_batches(batches, max_batch_rows(centroids_bc.value)):
            points = to_matrix(batch["embedding"]).astype(np.float64)
            increments = np.pad(
                np.rint(points / scale).astype(np.int64),
                ((0, 0), (0, 1)),
                constant_values=1,
            )
            np.add.at(
                totals, _nearest_centroids(points, centroids_bc.value), increments
            )
        yield pa.record_batch(
            {"place": np.flatnonzero(totals), "total": totals[totals != 0]}
        )

    sums = (
        map_batches(embeddings, sum_partition, "place bigint, total bigint")
        .groupBy("place")
        .sum("total")
        .toArrow()
    )
    totals = np.zeros((len(centroids), centroids.shape[1] + 1))
    totals.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    totals = totals[totals[:, -1] > 0]
    return totals[:, :-1] / totals[:, -1:] * scale


def _select_farthest_seeds(seeds: np.ndarray, count: int) -> np.ndarray:
    """Select the first ``count // 4`` seeds, then those farthest from earlier seeds, to cover every cluster.

    Queries in a cluster without a centroid are roughly equidistant from all cells, so few cells can be pruned.
    """
    min_sq_dists = np.empty(len(seeds))
    for idx in map(
        np.sort,
        np.array_split(_order_by_locality(seeds), 1 + len(seeds) // _SEED_BATCH_SIZE),
    ):
        sq_dists = _squared_distances(seeds[idx], seeds[idx].astype(float))
        min_sq_dists[idx] = sq_dists.min(
            axis=1, initial=np.inf, where=np.tri(len(idx), k=-1, dtype=bool)
        )
    min_sq_dists[: count // 4] = np.inf
    return seeds[np.argsort(-min_sq_dists, kind="stable")[:count]]


def _order_by_locality(points: np.ndarray) -> np.ndarray:
    """Return indices that order ``points`` by locality.

    Recursively bisects along the line between two distant points, splitting at the widest gap near the median.
    """
    if len(points) < 4:
        return np.arange(len(points))
    pivot_a = points[
        np.square(points - points[0].astype(float)).sum(axis=1).argmax()
    ].astype(float)
    pivot_b = points[np.square(points - pivot_a).sum(axis=1).argmax()]
    projections = (points - pivot_a) @ (pivot_b - pivot_a)
    quarter = len(points) // 4
    order = np.argsort(projections, kind="stable")
    split_idx = (
        quarter
        + 1
        + np.diff(projections[order][quarter : len(points) - quarter]).argmax()
    )
    return np.concatenate(
        [
            half[_order_by_locality(points[half])]
            for half in np.split(order, [split_idx])
        ]
    )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return each point's nearest centroid index. Near-ties go to the first, to mask batch-dependent rounding."""
    sq_dists = _squared_distances(points, centroids)
    min_sq_dists = sq_dists.min(axis=1)
    sq_norms = np.square(points, dtype=float).sum(axis=1)
    return (
        sq_dists <= (min_sq_dists + _TIE * (min_sq_dists + sq_norms))[:, None]
    ).argmax(axis=1)


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    sq_dists = -2 * vectors @ centroids.reshape(len(centroids), vectors.shape[1]).T
    sq_dists += np.square(vectors).sum(axis=1, keepdims=True)
    sq_dists += np.square(centroids).sum(axis=1)
    return np.maximum(sq_dists, 0, out=sq_dists)
