"""Elias-Fano encoding of sorted integers, with vectorized lookups directly on the compressed data."""

from dataclasses import dataclass

import numpy as np

from artloom.llm.texts import sliding_uint64_view

# Lookup table for the position of the n-th set bit in each byte value.
_SELECT_IN_BYTE = np.argsort(
    1
    - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"),
    axis=1,
    kind="stable",
).astype(np.uint8)


@dataclass(frozen=True)
class EliasFano:
    """An Elias-Fano encoded integer sequence.

    The low ``width`` bits of each value are bit-packed in ``lows``. The high part is unary-coded: value ``i`` sets bit
    ``high_part + i + 1`` of ``highs``. ``ones`` and ``zeros`` hold the cumulative bit counts before each 64-bit word
    of ``highs``.
    """

    width: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    ones: np.ndarray
    zeros: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode ``values``, which must be non-decreasing int64 values in the range [0, 2 ** 56)."""
        max_value = int(values.max(initial=0))
        width = max(0, (max_value // max(len(values), 1)).bit_length() - 1)
        low_bits = np.unpackbits(
            values.astype("<i8").view(np.uint8).reshape(-1, 8), 1, width, "little"
        )
        high_bits = np.zeros(
            ((max_value >> width) + len(values) + 2) // 64 * 64 + 64, bool
        )
        high_bits[(values >> width) + np.arange(1, len(values) + 1)] = True
        highs = np.packbits(high_bits, bitorder="little").view("<u8")
        ones = np.cumulative_sum(
            np.bitwise_count(highs), dtype=np.uint32, include_initial=True
        )
        lows = np.concatenate(
            [np.packbits(low_bits, bitorder="little"), np.zeros(8, np.uint8)]
        )
        return cls(
            np.array([width]),
            lows,
            highs,
            ones,
            np.arange(len(ones), dtype=np.uint32) * 64 - ones,
        )

    def __len__(self) -> int:
        return int(self.ones[-1])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        high_parts = self._select(positions, self.ones, flip=False) - positions - 1
        return high_parts << self.width[0] | self._low(positions)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first element >= each value, and whether it is an exact match.

        Elements with the same high bits lie between two zeros of ``highs``; their low bits are binary-searched.
        """
        high_parts = values >> self.width[0]
        low_parts = values & self._mask
        max_zero_rank = int(self.zeros[-1]) - 1
        begin, end = (
            self._select(zero_ranks, self.zeros, flip=True) - zero_ranks
            for zero_ranks in (
                np.minimum(high_parts, max_zero_rank),
                np.minimum(high_parts + 1, max_zero_rank),
            )
        )
        active = np.flatnonzero(begin < end)
        low = begin[active]
        high = end[active]
        targets = low_parts[active]
        while len(active):
            middle = (low + high) >> 1
            is_below = self._low(middle) < targets
            low = np.where(is_below, middle + 1, low)
            high = np.where(is_below, high, middle)
            begin[active] = low
            pending = np.flatnonzero(low < high)
            active = active[pending]
            low = low[pending]
            high = high[pending]
            targets = targets[pending]
        return begin, (begin < end) & (self._low(begin) == low_parts)

    @property
    def _mask(self) -> int:
        return (1 << int(self.width[0])) - 1

    def _low(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self.width[0]
        return (
            sliding_uint64_view(self.lows)[bit_offsets >> 3].view(np.int64)
            >> (bit_offsets & 7)
            & self._mask
        )

    def _select(
        self, ranks: np.ndarray, word_ranks: np.ndarray, flip: bool
    ) -> np.ndarray:
        """Return the positions in ``highs`` of the set bits with the given ranks, or of the unset bits if ``flip``."""
        ranks = ranks.astype(np.uint32)
        word_idx = np.searchsorted(word_ranks, ranks, side="right") - 1
        words = ~self.highs[word_idx] if flip else self.highs[word_idx]
        local_ranks = (ranks - word_ranks[word_idx]).astype(np.uint8)
        bit_offsets = np.zeros(len(ranks), np.uint8)
        for half_dtype in (np.uint32, np.uint16, np.uint8):
            lower_popcount = np.bitwise_count(words.astype(half_dtype))
            in_upper_half = (local_ranks >= lower_popcount).view(np.uint8)
            shift = in_upper_half * np.uint8(np.iinfo(half_dtype).bits)
            local_ranks -= lower_popcount * in_upper_half
            bit_offsets += shift
            words = (words >> shift).astype(half_dtype)
        return (word_idx << 6) + (
            bit_offsets
            + _SELECT_IN_BYTE.ravel()[words.astype(np.intp) << 3 | local_ranks]
        )
