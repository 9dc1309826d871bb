"""Selective signatures for sets in which only token combinations are rare, such as forms and log lines.

Tokens are hash-partitioned, and a set's tokens in one partition form a *compound token*. Two sets that differ in d
tokens differ in at most d partitions (Arasu, Ganti and Kaushik, 2006), so they share at least
``MIN_SHARED_COMPOUNDS`` of their d + ``MIN_SHARED_COMPOUNDS`` rarest compounds.
"""

import math
from fractions import Fraction

import numpy as np

from artloom.llm.arrays import (
    GOLDEN,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    spans,
)
from artloom.llm.shingles import HASH_MASK, LEVEL_SHIFT

SIZE_BAND_RATIO = 1.25
MIN_SHARED_COMPOUNDS = 2
# Below this similarity threshold, partitions are too small for compounds to be rarer than individual tokens.
MIN_THRESHOLD = Fraction(3, 4)


def compute_size_bands(sizes: np.ndarray) -> np.ndarray:
    return (np.log(sizes) / math.log(SIZE_BAND_RATIO)).astype(np.int64)


def build_compound_tokens(
    tokens: np.ndarray,
    offsets: np.ndarray,
    selected_sets: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rarest compounds of ``selected_sets`` as a flat array of negative integers, with offsets for all sets.

    The partition count depends on the size band of the smaller set in a pair, so each set is partitioned once for its
    own band and once for each lower band that could contain a match.
    """
    sizes = np.diff(offsets)
    min_bands = compute_size_bands(
        -(-sizes[selected_sets] * threshold.numerator // threshold.denominator)
    )
    band_counts = compute_size_bands(sizes[selected_sets]) - min_bands + 1
    set_indices = np.repeat(selected_sets, band_counts)
    bands = spans(min_bands, band_counts)
    max_sizes = np.ceil(SIZE_BAND_RATIO ** (bands + 1)).astype(np.int64)
    prefix_lengths = (
        max_sizes * (threshold.denominator - threshold.numerator) // threshold.numerator
        + MIN_SHARED_COMPOUNDS
    )
    n_partitions = prefix_lengths + (prefix_lengths + 3) // 4
    partition_offsets = lengths_to_offsets(n_partitions)

    set_tokens = tokens[spans(offsets[set_indices], sizes[set_indices])]
    token_rows = lengths_to_row_indices(sizes[set_indices])
    partition_indices = (
        partition_offsets[token_rows]
        + (set_tokens & HASH_MASK).view(np.int64) % n_partitions[token_rows]
    )
    compounds = (
        np.repeat(n_partitions, n_partitions) << 32 | spans(0, n_partitions)
    ).view(np.uint64) * GOLDEN
    np.add.at(compounds, partition_indices, mix64(set_tokens))
    rarity_scores = np.bincount(
        partition_indices,
        16 - (set_tokens >> LEVEL_SHIFT).view(np.int64),
        len(compounds),
    )
    prefix_indices = np.lexsort(
        (compounds, -rarity_scores, lengths_to_row_indices(n_partitions))
    )[spans(partition_offsets[:-1], prefix_lengths)]
    compound_counts = np.bincount(set_indices, prefix_lengths, len(sizes)).astype(
        np.int64
    )
    return compounds[prefix_indices].view(np.int64) | np.iinfo(
        np.int64
    ).min, lengths_to_offsets(compound_counts)
