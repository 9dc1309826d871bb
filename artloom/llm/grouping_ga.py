"""A single island of Falkenauer's grouping genetic algorithm for bin packing (1996).

A packing maps each item to a bin index. Genes represent whole bins, so a child inherits well-filled bins rather than
individual item assignments.
"""

from bisect import bisect_left, insort

import numpy as np

POPULATION_SIZE = 4
CROSSOVER_BINS = 8
MUTATION_BINS = 3
ORDER_NOISE = 0.02
UNASSIGNED = -1


class Island:
    """A small population of packings of the same items, kept sorted by ascending cost."""

    def __init__(
        self,
        lengths: np.ndarray,
        capacity: int,
        packings: list[np.ndarray],
        seed: list[int],
    ):
        self.lengths, self.capacity = lengths, capacity
        self._random = np.random.default_rng(seed)
        self._ranked: list[tuple[float, np.ndarray]] = []
        for packing in packings:
            self._admit(packing)
        empty_packing = np.full(len(lengths), UNASSIGNED)
        for member_idx in range(len(self._ranked), POPULATION_SIZE):
            if not self.is_optimal:
                self._admit(
                    self._best_fit(empty_packing, ORDER_NOISE if member_idx else 0)
                )

    @property
    def population(self) -> list[tuple[float, np.ndarray]]:
        """The ``(cost, packing)`` pairs, sorted by ascending cost."""
        return list(self._ranked)

    @property
    def is_optimal(self) -> bool:
        """Whether the best packing reaches the bin count lower bound from total length or items over half capacity."""
        min_bins = max(
            -(-int(self.lengths.sum()) // self.capacity),
            np.count_nonzero(2 * self.lengths > self.capacity),
        )
        return bool(self._ranked) and bool(self._ranked[0][1].max() + 1 <= min_bins)

    def evolve(self, children: int) -> None:
        for _ in range(children):
            if self.is_optimal:
                return
            rank_a, rank_b, donor_rank = self._random.integers(
                len(self._ranked), size=3
            )
            child = self.crossover(
                self._ranked[min(rank_a, rank_b)][1], self._ranked[donor_rank][1]
            )
            self._admit(self._best_fit(self._mutate(child), ORDER_NOISE))

    def crossover(self, parent: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Build a child by injecting well-filled donor bins and removing the parent bins that share items with them."""
        loads = self._loads(donor)
        well_filled_bins = np.flatnonzero(loads >= np.median(loads))
        selected_bins = self._random.choice(
            well_filled_bins, self._random.integers(1, CROSSOVER_BINS + 1)
        )
        is_injected = np.isin(donor, selected_bins)
        child = np.where(np.isin(parent, parent[is_injected]), UNASSIGNED, parent)
        child[is_injected] = parent.max() + 1 + donor[is_injected]
        return child

    def _mutate(self, packing: np.ndarray) -> np.ndarray:
        """Unassign the items of a few random bins, weighted by unused capacity."""
        loads = self._loads(packing)
        waste = (self.capacity - loads + 0.01) * (loads > 0)
        removed_bins = self._random.choice(
            len(loads), MUTATION_BINS, p=waste / waste.sum()
        )
        return np.where(np.isin(packing, removed_bins), UNASSIGNED, packing)

    def _best_fit(self, packing: np.ndarray, noise: float) -> np.ndarray:
        """Place unassigned items using best-fit decreasing, then renumber the bins consecutively."""
        packing, loads = packing.copy(), self._loads(packing)
        items = np.flatnonzero(packing == UNASSIGNED)
        items = items[
            np.argsort(
                -self.lengths[items] * self._random.normal(1, noise, len(items)),
                kind="stable",
            )
        ]
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        residual_keys = np.sort(
            (self.capacity - loads[open_bins]) << 32 | open_bins
        ).tolist()
        next_bin = len(loads)
        assignments = []
        for length in self.lengths[items].tolist():
            best_idx = bisect_left(residual_keys, length << 32)
            if best_idx == len(residual_keys):
                residual_keys.append(self.capacity << 32 | next_bin)
                next_bin += 1
            residual_key = residual_keys.pop(best_idx) - (length << 32)
            assignments.append(residual_key & 0xFFFFFFFF)
            if residual_key >> 32:
                insort(residual_keys, residual_key)
        packing[items] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _admit(self, packing: np.ndarray) -> None:
        """Insert a packing unless one with the same cost exists, keeping the best ``POPULATION_SIZE``.

        The cost favors fewer bins, then uneven loads, because a nearly empty bin is easy to eliminate.
        """
        fill_ratios = self._loads(packing) / self.capacity
        cost = len(fill_ratios) - float(np.mean(fill_ratios**2))
        if all(cost != existing_cost for existing_cost, _ in self._ranked):
            insort(self._ranked, (cost, packing), key=lambda member: member[0])
            del self._ranked[POPULATION_SIZE:]

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)
