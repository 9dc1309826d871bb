"""Wu-Manber multi-pattern search (1994), applied to words instead of characters."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from artloom.llm.arrays import (
    GOLDEN,
    to_binary_array,
    lengths_to_offsets,
    sum_rows,
    runs,
    spans,
)
from artloom.llm.texts import Words

BLOCK_WORDS = 2
LANE_WORDS = 128
COMPARISON_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class PatternTable:
    """An index of patterns with equal word counts. One table per length keeps short patterns from limiting the shifts.

    ``shifts`` maps the hash of the block ending at a word to the minimum distance to a pattern end. ``keys`` is sorted
    with the hash of each pattern's last block in the high bits, so a bucket is a contiguous range; the hash of the
    first block in the low bits narrows the bucket. Pattern ``p`` starts at word ``starts[p]`` of the pattern texts and
    occurs in the texts ``sources[source_offsets[p] : source_offsets[p + 1]]``.
    """

    shifts: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    sources: np.ndarray
    source_offsets: np.ndarray

    @classmethod
    def build(cls, patterns: Words, starts: np.ndarray, length: int) -> "PatternTable":
        """Deduplicate and index the patterns of ``length`` words that begin at ``starts``."""
        block_size = min(BLOCK_WORDS, length)
        word_bytes = to_binary_array(
            patterns.data[spans(patterns.starts, patterns.lengths)],
            lengths_to_offsets(patterns.lengths),
        )
        word_ids = word_bytes.dictionary_encode().indices.to_numpy()
        pattern_ids = np.zeros(len(starts), np.int64)
        for offset in range(length):
            pattern_ids = pd.factorize(
                pattern_ids * len(word_ids) + word_ids[starts + offset]
            )[0]
        keys = _keys(patterns, starts, length)
        order = np.lexsort((pattern_ids, keys))
        run_starts, run_lengths = runs(pattern_ids[order])
        sources = np.searchsorted(patterns.offsets, starts[order], side="right") - 1
        keys = keys[order][run_starts]
        starts = starts[order][run_starts]

        num_slots = 1 << (16 * min(len(patterns), len(starts) * length)).bit_length()
        shifts = np.full(num_slots, length - block_size + 1, np.min_scalar_type(length))
        for distance in reversed(range(length - block_size + 1)):
            shifts[
                _hash_blocks(
                    patterns, starts + length - block_size - distance, block_size
                )
                & (num_slots - 1)
            ] = distance
        return cls(shifts, keys, starts, sources, lengths_to_offsets(run_lengths))

    def search(
        self, patterns: Words, length: int, text: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of start word positions and pattern ids for all matches that lie within a single text."""
        starts = self._possible_starts(text, length)
        starts = starts[
            starts + length
            <= text.offsets[np.searchsorted(text.offsets, starts, side="right")]
        ]
        keys = _keys(text, starts, length)
        bucket_starts = np.searchsorted(self.keys, keys)
        bucket_sizes = np.searchsorted(self.keys, keys, side="right") - bucket_starts
        for batch_start, batch_size in zip(
            *runs(lengths_to_offsets(bucket_sizes)[:-1] // COMPARISON_BATCH_SIZE)
        ):
            batch = slice(batch_start, batch_start + batch_size)
            positions = np.repeat(starts[batch], bucket_sizes[batch])
            pattern_ids = spans(bucket_starts[batch], bucket_sizes[batch])
            for offset in range(length):
                is_match = _words_equal(
                    text,
                    positions + offset,
                    patterns,
                    self.starts[pattern_ids] + offset,
                )
                positions = positions[is_match]
                pattern_ids = pattern_ids[is_match]
            yield positions, pattern_ids

    def _possible_starts(self, text: Words, length: int) -> np.ndarray:
        """Find candidate match positions using the shift table. The scan is vectorized, with one cursor per segment."""
        block_size = min(BLOCK_WORDS, length)
        candidates = [np.empty(0, np.int64)]
        cursors = np.arange(0, len(text) - length + 1, LANE_WORDS)
        limits = np.minimum(cursors + LANE_WORDS, len(text) - length + 1)
        while len(cursors):
            shifts = self.shifts[
                _hash_blocks(text, cursors + length - block_size, block_size)
                & (len(self.shifts) - 1)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidates)


def _hash_blocks(words: Words, starts: np.ndarray, block_size: int) -> np.ndarray:
    hashes = words.hashes(starts)
    for offset in range(1, block_size):
        hashes = hashes * GOLDEN + words.hashes(starts + offset)
    return hashes.view(np.int64)


def _keys(words: Words, starts: np.ndarray, length: int) -> np.ndarray:
    block_size = min(BLOCK_WORDS, length)
    return (
        _hash_blocks(words, starts + length - block_size, block_size) << 32
        | _hash_blocks(words, starts, block_size) & 0xFFFFFFFF
    )


def _words_equal(
    left: Words, left_indices: np.ndarray, right: Words, right_indices: np.ndarray
) -> np.ndarray:
    same_length = left.lengths[left_indices] == right.lengths[right_indices]
    lengths = left.lengths[left_indices] * same_length
    left_bytes = left.data[spans(left.starts[left_indices], lengths)]
    right_bytes = right.data[spans(right.starts[right_indices], lengths)]
    return same_length & (
        sum_rows(left_bytes != right_bytes, lengths_to_offsets(lengths)) == 0
    )
