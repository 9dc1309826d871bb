"""Exact k-nearest-neighbour search over a bounded block of vectors within a single task."""

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_QUERIES_PER_STEP = 2048
_SCORES_PER_STEP = 1 << 19
_VALUES_PER_STEP = 1 << 18
# Products of larger values could overflow in single precision.
_SINGLE_PRECISION_LIMIT = 1e15


def to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a matrix with one row per embedding. Embeddings must be non-null and of equal length."""
    lengths = pc.unique(pc.list_value_length(embeddings)).to_pylist()
    if len(lengths) > 1 or None in lengths:
        raise ValueError(
            f"Embeddings must be non-null and of one length, but have the lengths {lengths}."
        )
    return (
        pc.list_flatten(embeddings)
        .to_numpy(zero_copy_only=False)
        .reshape(len(embeddings), sum(lengths))
    )


class SearchResult(NamedTuple):
    """Row indices into a block's members and their distances, nearest first, as two arrays of shape queries x k.

    Unfilled slots have an infinite distance.
    """

    rows: np.ndarray
    distances: np.ndarray


class VectorBlock:
    """Finds the ``k`` nearest rows of ``members`` by squared Euclidean distance, breaking ties by ascending ``keys``.

    A single-precision matrix product prefilters the members, with a margin above its worst-case rounding error.
    Distances to the remaining candidates are computed element-wise in double precision. The result is exact, and each
    distance depends only on its two vectors, not on how the data was partitioned or batched.
    """

    def __init__(
        self, members: pa.Table, keys: Sequence[str], k: int, first_cell: int = 0
    ):
        # Vectors are copied once and kept in input order; ``_places`` maps member indices to vector indices.
        self._vectors = to_matrix(members["embedding"])
        has_cells = "cell" in members.column_names
        order = (
            pc.sort_indices(members, [(key, "ascending") for key in keys])
            .to_numpy()
            .astype(np.intp)
        )
        cells = (
            members["cell"].to_numpy() - first_cell
            if has_cells
            else np.zeros(len(members), int)
        )
        self._places = eligible = _drop_excess_duplicates(
            self._vectors, cells, order, k
        )
        self.members = members.drop_columns("embedding").take(eligible)
        self.k = min(k, len(eligible))
        self._has_enough = 0 < k <= len(eligible)
        self._by_cell = np.argsort(cells[eligible], kind="stable")
        self._cells, self._cell_starts = np.unique(
            cells[eligible][self._by_cell], return_index=True
        )

    def search(
        self,
        queries: np.ndarray,
        probe_mask: np.ndarray | None = None,
        reach: np.ndarray | float = np.inf,
        found: SearchResult | None = None,
    ) -> SearchResult:
        """Return each query's nearest members within the squared search radius ``reach``.

        ``probe_mask`` is a queries x cells mask that restricts each query to certain values of the members' ``cell``
        column, offset by ``first_cell``. ``found`` holds earlier results from other cells and is updated in place.
        """
        shape = (len(queries), self.k)
        reach = np.broadcast_to(reach, len(queries))
        rows, distances = found or (np.zeros(shape, np.intp), np.full(shape, np.inf))
        for start in range(0, len(queries) if self.k else 0, _QUERIES_PER_STEP):
            chunk = slice(start, start + _QUERIES_PER_STEP)
            probes = self._visits(
                len(queries[chunk]), None if probe_mask is None else probe_mask[chunk]
            )
            self._fill(
                rows[chunk],
                distances[chunk],
                queries[chunk].astype(np.float64),
                reach[chunk],
                probes,
            )
        distances[distances > reach[:, None]] = np.inf
        return SearchResult(rows, distances)

    def reach(self, found: SearchResult) -> np.ndarray:
        """Return each query's k-th squared distance, an upper bound for its k nearest, or infinity if unknown."""
        return (
            found.distances[:, -1].copy()
            if self._has_enough
            else np.full(len(found.rows), np.inf)
        )

    def listed(self, found: SearchResult, columns: Sequence[str]) -> pa.Array:
        """Return each query's hits as a list of structs holding ``distance`` and the given member columns."""
        is_hit = np.isfinite(found.distances)
        hits = self.members.select(columns).take(found.rows[is_hit])
        hits = hits.add_column(0, "distance", [found.distances[is_hit]])
        structs = pa.StructArray.from_arrays(
            [column.combine_chunks() for column in hits.columns], hits.column_names
        )
        return pa.ListArray.from_arrays(
            np.append(0, is_hit.sum(axis=1).cumsum()).astype(np.int32), structs
        )

    @cached_property
    def _origin(self) -> np.ndarray:
        """The sample median used to centre the vectors, since rounding error grows with distance from the origin."""
        return np.median(
            self._vectors[self._places[:: 1 + len(self._places) // 256]].astype(
                np.float64
            ),
            axis=0,
        )

    @cached_property
    def _terms(self) -> np.ndarray:
        """The centred vectors with their squared norms appended, ordered by cell."""
        indices = self._places[self._by_cell]
        dimensions = self._vectors.shape[1]
        extremes = (
            np.stack([self._vectors.min(axis=0), self._vectors.max(axis=0)])
            - self._origin
        )
        terms = np.empty((len(indices), dimensions + 1), _screening_dtype(extremes))
        for chunk in _steps(len(indices), dimensions):
            centred = self._vectors[indices[chunk]] - self._origin
            terms[chunk, :-1], terms[chunk, -1] = centred, np.einsum(
                "ij,ij->i", centred, centred
            )
        return terms

    def _visits(
        self, num_queries: int, probe_mask: np.ndarray | None
    ) -> Iterator[tuple[np.ndarray, int, int]]:
        """Yield ``(query indices, start, stop)`` for each probed range of ``_terms``."""
        if probe_mask is None:
            yield np.arange(num_queries), 0, len(self._places)
            return
        cell_ranges = pairwise([*self._cell_starts, len(self._places)])
        for query_mask, (start, stop) in zip(
            np.ascontiguousarray(probe_mask.T)[self._cells], cell_ranges
        ):
            if query_mask.any():
                yield np.flatnonzero(query_mask), start, stop

    def _fill(
        self,
        best_rows: np.ndarray,
        best_dists: np.ndarray,
        queries: np.ndarray,
        reach: np.ndarray,
        probes: Iterator[tuple],
    ) -> None:
        """Update the top k in place, prefiltering probed members in chunks by each query's current k-th distance.

        A score is the squared distance minus the query's squared norm. Candidates are merged in batches, and each
        merge tightens the distance bounds.
        """
        centred = queries - self._origin
        sq_norms = np.square(centred).sum(axis=1)
        factors = np.hstack(
            [-2 * centred, np.ones((len(centred), 1))], dtype=_screening_dtype(centred)
        )
        rtol = 8 * (centred.shape[1] + 4) * float(np.finfo(np.float32).eps)
        bounds = np.minimum(best_dists[:, -1], reach)
        candidates = []
        num_pending = 0
        for query_idx, range_start, range_stop in probes:
            lhs = factors[query_idx]
            lhs_sq_norms = sq_norms[query_idx]
            chunk_size = max(_SCORES_PER_STEP // len(query_idx), self.k)
            for start in range(range_start, range_stop, chunk_size):
                scores = (
                    lhs @ self._terms[start : min(start + chunk_size, range_stop)].T
                )
                unbounded = np.flatnonzero(np.isinf(bounds[query_idx]))
                if len(unbounded) and scores.shape[1] >= self.k:
                    kth_scores = np.partition(scores[unbounded], self.k - 1)[
                        :, self.k - 1
                    ]
                    bounds[query_idx[unbounded]] = np.abs(
                        kth_scores + lhs_sq_norms[unbounded]
                    )
                limits = (
                    bounds[query_idx] * (1 + rtol)
                    - lhs_sq_norms * (1 - rtol)
                    + np.finfo(np.float32).tiny
                )
                has_candidates = scores.min(axis=1) <= limits
                rows, cols = np.divmod(
                    np.flatnonzero(
                        scores[has_candidates] <= limits[has_candidates, None]
                    ),
                    scores.shape[1],
                )
                candidates.append(
                    (query_idx[has_candidates][rows], self._by_cell[start + cols])
                )
                num_pending += len(rows)
                if num_pending > best_dists.size:
                    self._admit(best_rows, best_dists, queries, *np.hstack(candidates))
                    bounds = np.minimum(best_dists[:, -1], reach)
                    candidates = []
                    num_pending = 0
        if num_pending:
            self._admit(best_rows, best_dists, queries, *np.hstack(candidates))

    def _admit(
        self,
        best_rows: np.ndarray,
        best_dists: np.ndarray,
        queries: np.ndarray,
        query_idx: np.ndarray,
        rows: np.ndarray,
    ) -> None:
        """Compute exact distances for the candidate pairs and merge them into the current top k."""
        exact_dists = [
            np.square(
                queries[query_idx[chunk]] - self._vectors[self._places[rows[chunk]]]
            ).sum(axis=1)
            for chunk in _steps(len(rows), queries.shape[1])
        ]
        all_query_idx = np.arange(len(queries))
        query_idx, rows = np.append(all_query_idx.repeat(self.k), query_idx), np.append(
            best_rows, rows
        )
        distances = np.concatenate([best_dists.ravel(), *exact_dists])
        order = np.lexsort((rows, distances, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], all_query_idx)[:, None]
            + np.arange(self.k)
        ]
        best_rows[:], best_dists[:] = rows[top_k], distances[top_k]


def _screening_dtype(values: np.ndarray) -> type:
    return (
        np.float32
        if max(values.max(), -values.min()) < _SINGLE_PRECISION_LIMIT
        else np.float64
    )


def _steps(num_rows: int, dimensions: int) -> Iterator[slice]:
    chunk_size = 1 + _VALUES_PER_STEP // max(dimensions, 1)
    return (
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    )


def _drop_excess_duplicates(
    vectors: np.ndarray, cells: np.ndarray, order: np.ndarray, max_copies: int
) -> np.ndarray:
    """Filter ``order`` to the first ``max_copies`` copies of each vector per cell; later ones lose every tie-break.

    Sorting by checksum groups the duplicates, so only adjacent rows with equal checksums are compared.
    """
    if not 0 < max_copies < len(vectors):
        return order
    bits = vectors.view(f"u{vectors.itemsize}")
    checksums = np.empty(len(vectors), np.uint64)
    weights = np.random.default_rng(0).integers(
        1 << 63, size=bits.shape[1], dtype=np.uint64
    ) | np.uint64(1)
    for chunk in _steps(*bits.shape):
        checksums[chunk] = bits[chunk].astype(np.uint64) @ weights
    checksum_order = np.lexsort((checksums[order], cells[order]))
    rows = order[checksum_order]
    is_duplicate = np.zeros(len(order), bool)
    candidates = 1 + np.flatnonzero(
        (np.diff(checksums[rows]) == 0) & (np.diff(cells[rows]) == 0)
    )
    for indices in (
        candidates[chunk] for chunk in _steps(len(candidates), bits.shape[1])
    ):
        is_duplicate[indices] = (bits[rows[indices]] == bits[rows[indices - 1]]).all(
            axis=1
        )
    positions = np.arange(len(order))
    duplicate_rank = positions - np.maximum.accumulate(
        np.where(is_duplicate, 0, positions)
    )
    return np.delete(order, checksum_order[duplicate_rank >= max_copies])
