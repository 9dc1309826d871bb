"""A smoothed trigram model stored in an Elias-Fano trie (Pibiri and Venturini, 2017).

Contexts are stored in reverse order (most recent token first), matching the key layout in ``trigrams``. Each context
points to the tokens observed after it.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from artloom.llm.arrays import count_unique, lengths_to_offsets, runs
from artloom.llm.elias_fano import EliasFano
from artloom.llm.store import part, add_key_prefix
from artloom.llm.trigrams import (
    ELSEWHERE,
    FIRST_LOCAL_ID,
    ID_BITS,
    ID_MASK,
    KEPT_ELSEWHERE,
    KINDS_ELSEWHERE,
    LocalIds,
    Trigrams,
)

NOT_FOUND = -1

KeyCounts = tuple[np.ndarray, np.ndarray]

_LEVELS = ("short_contexts", "bigrams", "long_contexts", "trigrams")


@dataclass(frozen=True)
class KneserNeySmoothing:
    """Interpolated Kneser-Ney smoothing with a prior.

    An n-gram seen c times in a context seen n times gets probability mass ``(c - discount) / (n + strength)``. The
    remaining mass, including that of n-grams seen fewer than ``least_count`` times, backs off to the lower order.
    """

    discount: float = 0.9
    strength: float = 30.0
    least_count: int = 2

    def kept(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts >= self.least_count, counts - self.discount, 0.0)


@dataclass(frozen=True)
class Level:
    """One trie level. The children of parent ``p`` are the nodes ``pointers[p]`` to ``pointers[p + 1]``, sorted by id.

    ``labels`` starts with 0, followed by each node's id plus one, offset by the last label under the preceding parents
    to keep the sequence increasing. ``codes`` are the node values, quantised to one-byte indices into ``codebook``.
    """

    pointers: EliasFano
    labels: EliasFano
    codes: np.ndarray
    codebook: np.ndarray

    @classmethod
    def build(
        cls, parents: np.ndarray, ids: np.ndarray, values: np.ndarray, parent_count: int
    ) -> "Level":
        run_starts, run_lengths = runs(parents)
        labels = (
            ids
            + 1
            + np.repeat(
                lengths_to_offsets(ids[run_starts + run_lengths - 1] + 1)[:-1],
                run_lengths,
            )
        )
        codebook = np.linspace(0, values.min(initial=-1e-9), 256)
        return cls(
            EliasFano.encode(
                lengths_to_offsets(np.bincount(parents, minlength=parent_count))
            ),
            EliasFano.encode(np.concatenate([[0], labels])),
            np.rint(values / codebook[1]).clip(0, 255).astype(np.uint8),
            codebook,
        )

    @classmethod
    def from_arrays(cls, arrays: Mapping[str, np.ndarray]) -> "Level":
        pointers, labels = (
            EliasFano(**part(name, arrays)) for name in ("pointers", "labels")
        )
        return cls(pointers, labels, arrays["codes"], arrays["codebook"])

    def arrays(self) -> dict[str, np.ndarray]:
        sequences = add_key_prefix("pointers", vars(self.pointers)) | add_key_prefix(
            "labels", vars(self.labels)
        )
        return sequences | {"codes": self.codes, "codebook": self.codebook}

    def find(self, parents: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return each parent's child with the given id, or ``NOT_FOUND``.

        Uses a successor search relative to the parent's base label.
        """
        nodes = np.full(len(ids), NOT_FOUND)
        valid_indices = np.flatnonzero(parents != NOT_FOUND)
        parents = parents[valid_indices]
        run_starts, run_lengths = runs(parents)
        base_labels = self.labels[self.pointers[parents[run_starts]]]
        positions, is_equal = self.labels.successor(
            np.repeat(base_labels + 1, run_lengths) + ids[valid_indices]
        )
        found = is_equal & (
            positions <= np.repeat(self.pointers[parents[run_starts] + 1], run_lengths)
        )
        nodes[valid_indices[found]] = positions[found] - 1
        return nodes

    def powers(self, nodes: np.ndarray, default: float) -> np.ndarray:
        """Return ``10 ** value`` for each node, or ``default`` where the node is ``NOT_FOUND``."""
        powers = np.full(len(nodes), float(default))
        found = np.flatnonzero(nodes != NOT_FOUND)
        powers[found] = (10.0**self.codebook)[self.codes[nodes[found]]]
        return powers


@dataclass(frozen=True)
class TrigramTrie:
    """Trie with log10 back-off weights in the context levels and log10 probability masses in the n-gram levels.

    The n-gram orders are interpolated at lookup time, so a bigram may be stored in another file. ``rare`` holds the
    sorted hashes of the tokens with local ids in this trie, and ``rare_numbers`` their local indices.
    """

    short_contexts: Level
    bigrams: Level
    long_contexts: Level
    trigrams: Level
    rare: np.ndarray
    rare_numbers: np.ndarray

    @classmethod
    def estimate(
        cls, bigrams: KeyCounts, trigrams: Trigrams, smoothing: KneserNeySmoothing
    ) -> "TrigramTrie":
        """Build a trie from continuation and trigram counts. Each input must contain all n-grams of its contexts."""
        bigram_keys, bigram_masses, bigram_contexts, bigram_backoffs = _discount_counts(
            *bigrams, smoothing
        )
        trigram_keys, trigram_masses, long_contexts, long_backoffs = _discount_counts(
            trigrams.keys, trigrams.counts, smoothing
        )
        short_contexts = np.union1d(bigram_contexts, long_contexts >> ID_BITS)
        short_backoffs = np.ones(len(short_contexts))
        short_backoffs[np.searchsorted(short_contexts, bigram_contexts)] = (
            bigram_backoffs
        )
        used_indices = np.unique(LocalIds(np.append(bigram_keys, trigram_keys)).numbers)

        def build_level(
            keys: np.ndarray, values: np.ndarray, parent_keys: np.ndarray
        ) -> Level:
            parent_indices = np.searchsorted(parent_keys, keys >> ID_BITS)
            return Level.build(
                parent_indices, keys & ID_MASK, np.log10(values), len(parent_keys)
            )

        return cls(
            build_level(short_contexts, short_backoffs, np.zeros(1, np.int64)),
            build_level(bigram_keys, bigram_masses, short_contexts),
            build_level(long_contexts, long_backoffs, short_contexts),
            build_level(trigram_keys, trigram_masses, long_contexts),
            trigrams.rare[used_indices],
            used_indices.astype(np.int32),
        )

    @classmethod
    def from_arrays(cls, arrays: Mapping[str, np.ndarray]) -> "TrigramTrie":
        return cls(
            *(Level.from_arrays(part(name, arrays)) for name in _LEVELS),
            arrays["rare"],
            arrays["rare_numbers"]
        )

    def arrays(self) -> dict[str, np.ndarray]:
        levels = (
            add_key_prefix(name, getattr(self, name).arrays()) for name in _LEVELS
        )
        tokens = {"rare": self.rare, "rare_numbers": self.rare_numbers}
        return {
            key: values
            for arrays in (*levels, tokens)
            for key, values in arrays.items()
        }

    def look_up(self, queries: Trigrams, num_salted_ids: int = 0) -> list[np.ndarray]:
        """Return the bigram back-off weight, bigram mass, trigram back-off weight and trigram mass for each key.

        Bigram lookups are skipped for context ids below ``num_salted_ids``. Lookups are fastest with sorted keys.
        """
        keys = self._in_own_ids(queries)
        context_starts, context_sizes = runs(keys >> ID_BITS)
        contexts = keys[context_starts] >> ID_BITS
        target_ids = keys & ID_MASK
        short_starts, short_sizes = runs(contexts >> ID_BITS)
        short_nodes = np.repeat(
            self.short_contexts.find(
                np.zeros_like(short_starts), contexts[short_starts] >> ID_BITS
            ),
            short_sizes,
        )
        long_nodes = self.long_contexts.find(short_nodes, contexts & ID_MASK)
        short_nodes[contexts >> ID_BITS < num_salted_ids] = NOT_FOUND
        return [
            np.repeat(self.short_contexts.powers(short_nodes, 1), context_sizes),
            self.bigrams.powers(
                self.bigrams.find(np.repeat(short_nodes, context_sizes), target_ids), 0
            ),
            np.repeat(self.long_contexts.powers(long_nodes, 1), context_sizes),
            self.trigrams.powers(
                self.trigrams.find(np.repeat(long_nodes, context_sizes), target_ids), 0
            ),
        ]

    def _in_own_ids(self, queries: Trigrams) -> np.ndarray:
        """Remap query keys to this trie's local ids. Unknown rare tokens get the maximum id, which matches no node."""
        local_ids = LocalIds(queries.keys)
        token_hashes = queries.rare[local_ids.numbers]
        local_indices = np.full(len(local_ids.numbers), ID_MASK - FIRST_LOCAL_ID)
        if len(self.rare):
            positions = np.searchsorted(self.rare[:-1], token_hashes)
            local_indices = np.where(
                self.rare[positions] == token_hashes,
                self.rare_numbers[positions],
                local_indices,
            )
        return local_ids.renumbered(local_indices)


def continuation_counts(keys: np.ndarray) -> KeyCounts:
    """Return the sorted suffix bigrams of distinct trigram ``keys``, and how many distinct tokens precede each."""
    keys = keys[_is_token_id(keys & ID_MASK)]
    return count_unique(keys >> 2 * ID_BITS << ID_BITS | keys & ID_MASK)


def _is_token_id(ids: np.ndarray) -> np.ndarray:
    return (ids < ELSEWHERE) | (ids >= FIRST_LOCAL_ID)


def _discount_counts(
    keys: np.ndarray, counts: np.ndarray, smoothing: KneserNeySmoothing
) -> tuple[np.ndarray, ...]:
    """Return the retained n-grams, their probability masses, their distinct contexts and the back-off weights.

    A context with continuations stored elsewhere records the mass of a single occurrence under ``KINDS_ELSEWHERE``.
    """
    ids, (context_starts, context_sizes) = keys & ID_MASK, runs(keys >> ID_BITS)
    is_token = _is_token_id(ids)
    is_distinct_count = ids == KINDS_ELSEWHERE
    discounted_counts = is_token * smoothing.kept(counts)
    totals = (
        np.add.reduceat(counts * (is_token | (ids == ELSEWHERE)), context_starts)
        + smoothing.strength
    )
    discounted_totals = np.add.reduceat(
        discounted_counts
        + counts * ((ids == KEPT_ELSEWHERE) - is_distinct_count * smoothing.discount),
        context_starts,
    )
    masses = (discounted_counts + is_distinct_count) / np.repeat(totals, context_sizes)
    is_used = discounted_totals > 0
    return (
        keys[masses > 0],
        masses[masses > 0],
        keys[context_starts[is_used]] >> ID_BITS,
        (1 - discounted_totals / totals)[is_used],
    )
