"""Inverted multi-index (Babenko and Lempitsky, 2012): two codebooks, one per vector half, define a grid of cells."""

from dataclasses import dataclass

import numpy as np

KMEANS_ITERATIONS = 10
DISTANCE_BATCH_SIZE = 1 << 22


@dataclass(frozen=True)
class MultiIndex:
    """Cell ``i * size + j`` holds the unit vectors whose halves are nearest to ``first[i]`` and ``second[j]``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, codebook_size: int) -> "MultiIndex":
        """Run k-means on each half of ``sample``, which must be shuffled and have an even number of dimensions."""
        return cls(*(_fit_kmeans(half, codebook_size) for half in np.hsplit(sample, 2)))

    @property
    def size(self) -> int:
        return len(self.first)

    @property
    def width(self) -> int:
        return 2 * self.first.shape[1]

    def traverse(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return each vector's ``num_probes`` nearest cells, its own cell first, using the multi-sequence algorithm.

        With both codebooks sorted by distance, the next cell is always the first unvisited cell of some grid row.
        These cells form the frontier; each step takes the nearest one and advances that row by one column.
        """
        num_candidates = min(num_probes, self.size)
        vector_indices = np.arange(len(vectors))
        half_distances = self._half_distances(vectors)
        orders = [
            np.argsort(distances, axis=1, kind="stable")[:, :num_candidates]
            for distances in half_distances
        ]
        row_distances, column_distances = (
            np.take_along_axis(distances, order, 1)
            for distances, order in zip(half_distances, orders)
        )
        column_distances = np.pad(
            column_distances, ((0, 0), (0, 1)), constant_values=np.inf
        )
        frontier = row_distances + column_distances[:, :1]
        next_columns = np.zeros(row_distances.shape, np.int64)
        cells = np.empty((len(vectors), min(num_probes, self.size**2)), np.int64)
        for step in range(cells.shape[1]):
            row = frontier.argmin(axis=1)
            column = next_columns[vector_indices, row]
            cells[:, step] = (
                orders[0][vector_indices, row] * self.size
                + orders[1][vector_indices, column]
            )
            next_columns[vector_indices, row] += 1
            frontier[vector_indices, row] = (
                row_distances[vector_indices, row]
                + column_distances[vector_indices, column + 1]
            )
        return cells

    def visits_to_reach(self, vector: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return, for each of ``cells``, the number of probes that guarantees a traversal for ``vector`` visits it."""
        (row_distances,), (column_distances,) = self._half_distances(vector[None])
        unique_cells, inverse = np.unique(cells, return_inverse=True)
        distances = (
            row_distances[unique_cells // self.size]
            + column_distances[unique_cells % self.size]
            + 1e-12
        )
        return np.searchsorted(
            np.sort(column_distances), distances[:, None] - row_distances, side="right"
        ).sum(axis=1)[inverse]

    def _half_distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [
            _shifted_squared_distances(half, codebook)
            for half, codebook in zip(np.hsplit(vectors, 2), (self.first, self.second))
        ]


def _shifted_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, minus each point's squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = points[:num_clusters].copy()
    batches = np.array_split(
        points, 1 + len(points) * len(centroids) // DISTANCE_BATCH_SIZE
    )
    for _ in range(KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [
                _shifted_squared_distances(batch, centroids).argmin(axis=1)
                for batch in batches
            ]
        )
        sums = np.zeros_like(centroids)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.add.at(sums, assignments, points)
        np.divide(sums, cluster_sizes, out=centroids, where=cluster_sizes > 0)
    return centroids
