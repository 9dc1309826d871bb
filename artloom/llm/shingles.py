"""Encode sets of word shingles as sorted 64-bit tokens, with rare shingles first.

From the most significant bit, a token holds 3 bits of shingle frequency level, 6 bits of word frequency, and 55 bits of
hash. Documents share shingles of rare words as boilerplate rather than by chance, and boilerplate gets a higher level.
An exact join only needs the same ordering for every document; the frequency estimates affect performance, not results.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from artloom.llm.arrays import (
    GOLDEN,
    count_unique,
    mix64,
    lengths_to_offsets,
    sum_rows,
    spans,
)
from artloom.llm.gathering import sum_partition_counters
from artloom.llm.texts import NON_SPACE, Words, iter_text_chunks

LEVEL_SHIFT, HASH_BITS = 61, 55
HASH_MASK = np.uint64((1 << HASH_BITS) - 1)
COUNT_BUFFER_TOKENS = 1 << 22
WORD_HASH_BUCKETS = 1 << 17
RARITY_PER_BIT, RAREST = 3, 63


class FrequencyTables(NamedTuple):
    """Word rarity (0 to 63) and shingle frequency level (0 to 7), each indexed by hash bucket."""

    rarities: np.ndarray
    levels: np.ndarray


def build_shingle_sets(
    texts: pa.Array, width: int, frequencies: FrequencyTables
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated tokens as one flat array, plus the per-text offsets.

    A text with fewer than ``width`` words yields a single shingle of all its words; a text without words yields none.
    """
    words = Words.of(texts, NON_SPACE)
    return _shingle_sets_from_words(words.hashes(), words.counts, width, frequencies)


def _shingle_sets_from_words(
    word_hashes: np.ndarray,
    lengths: np.ndarray,
    width: int,
    frequencies: FrequencyTables,
) -> tuple[np.ndarray, ...]:
    padded_offsets = lengths_to_offsets(lengths + width - 1)
    hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    rarities = np.zeros(padded_offsets[-1] + width, np.uint32)
    positions = spans(padded_offsets[:-1], lengths)
    hashes[positions], rarities[positions] = (
        word_hashes,
        frequencies.rarities[_bucket_indices(word_hashes, len(frequencies.rarities))],
    )
    rolling_hashes = hashes[:-width].copy()
    rarity_sums = rarities[:-width].copy()
    for step in range(1, width):
        rolling_hashes *= GOLDEN
        rolling_hashes += hashes[step : step - width]
        rarity_sums += rarities[step : step - width]

    counts = np.maximum(lengths - width + 1, lengths > 0)
    starts = spans(padded_offsets[:-1], counts)
    offsets = lengths_to_offsets(counts)
    tokens = mix64(rolling_hashes[starts]) & HASH_MASK
    tokens |= (
        frequencies.levels[_bucket_indices(tokens, len(frequencies.levels))].astype(
            np.uint64
        )
        << LEVEL_SHIFT
    )
    tokens |= (RAREST - rarity_sums[starts] // width).astype(np.uint64) << HASH_BITS

    for doc_tokens in np.split(tokens, offsets[1:-1]):
        doc_tokens.sort()
    is_first = np.ones(len(tokens) + 1, bool)
    is_first[1:-1] = tokens[1:] != tokens[:-1]
    is_first[offsets] = True
    return tokens[is_first[:-1]], lengths_to_offsets(sum_rows(is_first, offsets))


def count_frequencies(docs: DataFrame, width: int, bucket_bits: int) -> FrequencyTables:
    """Count words and repeated shingles in a single pass, hashing the shingles into ``2 ** bucket_bits`` buckets."""
    num_buckets = 1 << bucket_bits
    empty_tables = FrequencyTables(*np.zeros((2, 1), np.uint8))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counters = np.zeros(WORD_HASH_BUCKETS + num_buckets, np.uint32)
        word_counts, repeat_counts = np.split(counters, [WORD_HASH_BUCKETS])

        def iter_shingles() -> Iterator[np.ndarray]:
            for chunk in iter_text_chunks(batches):
                words = Words.of(chunk["text"], NON_SPACE)
                hashes = words.hashes()
                word_counts[:] += np.bincount(
                    _bucket_indices(hashes, WORD_HASH_BUCKETS),
                    minlength=WORD_HASH_BUCKETS,
                ).astype(np.uint32)
                yield _shingle_sets_from_words(
                    hashes, words.counts, width, empty_tables
                )[0]

        for tokens in _buffer_tokens(iter_shingles()):
            tokens.sort()
            buckets, counts = count_unique(
                _bucket_indices(tokens[1:][tokens[1:] == tokens[:-1]], num_buckets)
            )
            repeat_counts[buckets] += counts.astype(np.uint32)
        return counters

    word_counts, repeat_counts = np.split(
        sum_partition_counters(
            docs.select("text"), count_partition, WORD_HASH_BUCKETS + num_buckets
        ),
        [WORD_HASH_BUCKETS],
    )
    rarities = np.minimum(
        RARITY_PER_BIT * np.log2((word_counts.sum() + 1) / (word_counts + 1)), RAREST
    )
    levels = np.searchsorted(
        (1 + 2 * np.median(repeat_counts)) * 4.0 ** np.arange(7),
        repeat_counts,
        side="right",
    )
    return FrequencyTables(rarities.astype(np.uint8), levels.astype(np.uint8))


def _bucket_indices(tokens: np.ndarray, num_buckets: int) -> np.ndarray:
    return tokens.view(np.int64) & (num_buckets - 1)


def _buffer_tokens(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield the tokens in batches of up to ``COUNT_BUFFER_TOKENS``. Every batch reuses the same buffer."""
    buffer = np.empty(COUNT_BUFFER_TOKENS, np.uint64)
    filled = 0
    for tokens in arrays:
        while len(tokens):
            chunk, tokens = np.split(tokens, [len(buffer) - filled])
            buffer[filled : filled + len(chunk)] = chunk
            filled = (filled + len(chunk)) % len(buffer)
            if not filled:
                yield buffer
    yield buffer[:filled]
