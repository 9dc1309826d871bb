"""Utilities for ragged NumPy arrays (variable-length rows stored in one flat array) and Arrow conversion."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective uint64 hash in which each output bit depends on all input bits."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def spans(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for all rows."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def count_unique(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    starts, lengths = runs(sorted_values)
    return sorted_values[starts], lengths


def sum_rows(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each row, returning 0 for empty rows. Unsigned sums wrap on overflow."""
    prefix_sums = np.cumulative_sum(values, include_initial=True)
    return np.diff(prefix_sums[offsets])


def group_indices_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each label and its indices, both in ascending order."""
    order = np.argsort(
        labels.astype(np.min_scalar_type(labels.max(initial=0))), kind="stable"
    )
    for start, length in zip(*runs(labels[order])):
        yield int(labels[order[start]]), order[start : start + length]


def accumulate_counts(
    batches: Iterable[tuple[np.ndarray, np.ndarray]], max_keys: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge batches of sorted keys and their counts, flushing partial sums to limit the buffer to about ``max_keys``."""
    pending, n_merged_keys, n_pending_keys = [], 0, 0
    for batch in batches:
        pending.append(batch)
        n_pending_keys += len(batch[0])
        if n_pending_keys > min(max_keys, 2 * n_merged_keys + (1 << 20)):
            pending = [_merge_counts(pending)]
            n_merged_keys = n_pending_keys = len(pending[0][0])
            if 2 * n_merged_keys >= max_keys:
                yield pending.pop()
                n_merged_keys = n_pending_keys = 0
    if pending:
        yield _merge_counts(pending)


def _merge_counts(
    batches: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*batches))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts, _ = runs(keys)
    return keys[starts], np.add.reduceat(counts[order], starts)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each row."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )
