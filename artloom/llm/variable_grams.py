"""Variable-length grams (Li, Wang and Yang, 2007): longer for common character sequences, shorter for rare ones.

The dictionary is a frequency-pruned trie in which only frequent grams have children. Only these inner nodes are
stored. The gram at each position in a word is the longest match in the trie, so it ends at a leaf. When several grams
end at the same character, only the shortest is kept. Whether a gram is selected therefore depends only on its own
characters, and an edit affects only the grams it overlaps.

The trie is broadcast, so its size is bounded. If the vocabulary is so large that even the leaves are common, each gram
is extended a few characters past its leaf. This acts like additional complete trie levels that need no storage.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artloom.llm.arrays import (
    GOLDEN,
    accumulate_counts,
    count_unique,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    spans,
)
from artloom.llm.texts import iter_text_chunks
from artloom.operators.tasks import map_batches

CHUNK_BYTES = 1 << 17
COUNT_BUFFER_GRAMS = 1 << 21
MAX_GRAM_LENGTH_RANGE = 6, 16

# Sentinel that pads both ends of every word. It is outside the Unicode code point range.
_BOUNDARY_CODE_POINT = 0x110000


@dataclass(frozen=True)
class GramDecomposition:
    """Per-word gram data for edit-distance filtering.

    ``affected`` is the maximum number of grams the edits can change. ``signatures`` are bitmaps with a bit set for
    each gram. ``rarest`` holds up to ``affected + 1`` of each word's rarest grams, delimited by ``offsets``.
    """

    affected: np.ndarray
    signatures: np.ndarray
    rarest: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class GramDictionary:
    """The hashes of the ``frequent`` grams and their ``counts``, one array per length starting at ``shortest``.

    Each gram extends ``overhang`` characters past its leaf, up to a total length of ``longest``.
    """

    shortest: int
    longest: int
    frequent: tuple[np.ndarray, ...] = ()
    counts: tuple[np.ndarray, ...] = ()
    overhang: int = 0

    @cached_property
    def _lookups(self) -> list[tuple[pd.Index, np.ndarray]]:
        return [
            (pd.Index(grams), np.append(counts, 0))
            for grams, counts in zip(self.frequent, self.counts)
        ]

    def children(self, words: pa.Array) -> np.ndarray:
        """Return every occurrence of a gram that extends one of the longest frequent grams by one character."""
        code_points, starts, _ = self._padded(words)
        grams, sizes, _ = self._longest_matches(code_points, starts)
        return grams[sizes == self.shortest + len(self.frequent)]

    def decompose(self, words: pa.Array, max_edits: int) -> GramDecomposition:
        """Split each word into grams. Any word within ``max_edits`` edits lacks at most ``affected`` of those grams."""
        code_points, starts, word_offsets = self._padded(words)
        grams, sizes, counts = self._longest_matches(code_points, starts)
        for _ in range(self.overhang):
            active = np.flatnonzero(sizes < self.longest)
            next_chars = code_points[starts[active] + sizes[active]]
            grams[active], sizes[active] = (
                _extend_gram_hashes(grams[active], next_chars),
                sizes[active] + 1,
            )
            # Leaves have no stored count, but each additional character makes a gram rarer.
            counts[active] -= next_chars != _BOUNDARY_CODE_POINT
        position_to_word = lengths_to_row_indices(np.diff(word_offsets))
        ends = starts + sizes
        is_shortest = np.append(ends[:-1] != ends[1:], True)
        grams = grams[is_shortest]
        counts = counts[is_shortest]
        starts = starts[is_shortest]
        ends = ends[is_shortest]

        # An edit applies to a character or the gap before it, including the trailing boundary marker.
        coverage_deltas = np.bincount(
            starts, minlength=len(code_points) + 1
        ) - np.bincount(ends, minlength=len(code_points) + 1)
        editable_lengths = np.diff(word_offsets) - 2 * self.longest + 2
        coverage = np.cumsum(coverage_deltas)[
            spans(word_offsets[:-1] + self.longest, editable_lengths)
        ]
        affected = max_edits * np.maximum.reduceat(
            coverage, lengths_to_offsets(editable_lengths)[:-1]
        )

        order = np.lexsort((grams, counts, position_to_word[starts]))
        grams = grams[order]
        word_ids = position_to_word[starts[order]]
        is_new = np.append(
            True, (grams[1:] != grams[:-1]) | (word_ids[1:] != word_ids[:-1])
        )
        grams = grams[is_new]
        grams_per_word = np.bincount(word_ids[is_new])
        gram_offsets = lengths_to_offsets(grams_per_word)[:-1]
        prefix_lengths = np.minimum(affected + 1, grams_per_word)
        signatures = np.bitwise_or.reduceat(np.int64(1) << (grams & 63), gram_offsets)
        return GramDecomposition(
            affected,
            signatures,
            grams[spans(gram_offsets, prefix_lengths)],
            lengths_to_offsets(prefix_lengths),
        )

    def _padded(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the boundary-padded code points, the gram start positions and the word offsets.

        The first gram of every word is all padding. No edit affects it, so even the shortest words share a gram.
        """
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        word_offsets = lengths_to_offsets(lengths + 2 * self.longest - 1)
        code_points = np.full(word_offsets[-1], _BOUNDARY_CODE_POINT, np.uint64)
        encoded = "".join(words.to_numpy(zero_copy_only=False)).encode("utf-32-le")
        code_points[spans(word_offsets[:-1] + self.longest, lengths)] = np.frombuffer(
            encoded, "<u4"
        )
        return (
            code_points,
            spans(word_offsets[:-1], lengths + self.longest),
            word_offsets,
        )

    def _longest_matches(
        self, code_points: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, length and count of the longest match at each start. Infrequent grams have a count of 0."""
        grams, sizes, counts = np.zeros((3, len(starts)), np.int64)
        active = np.arange(len(starts))
        for size in range(1, self.longest + 1):
            grams[active] = _extend_gram_hashes(
                grams[active], code_points[starts[active] + size - 1]
            )
            sizes[active], counts[active] = size, 0
            if size >= self.shortest + len(self.frequent):
                break
            if size >= self.shortest:
                gram_index, frequencies = self._lookups[size - self.shortest]
                counts[active] = frequencies[gram_index.get_indexer(grams[active])]
                active = active[counts[active] > 0]
        return grams, sizes, counts


def build_dictionary(
    words: DataFrame,
    shortest: int = 2,
    longest: int | None = None,
    rare_count: int = 64,
    grams_per_length: int = 1 << 18,
) -> GramDictionary:
    """Count the grams in ``text`` one length at a time, extending those that occur more than ``rare_count`` times.

    ``longest`` defaults to the length at which a typical gram is that rare, clipped to ``MAX_GRAM_LENGTH_RANGE``. It
    grows with the vocabulary, and faster for a small alphabet. Each length has at most ``grams_per_length`` frequent
    grams to bound the broadcast size; ``overhang`` compensates for the omitted ones. The dictionary affects only the
    length of the posting lists, never which matches are found.
    """
    num_words, num_chars, alphabet_size = _compute_word_stats(words)
    if longest is None:
        longest = int(
            np.clip(
                math.ceil(math.log(max(num_chars / rare_count, 1), alphabet_size)),
                *MAX_GRAM_LENGTH_RANGE
            )
        )
    if not 1 <= shortest < longest:
        raise ValueError(
            "The shortest gram needs a letter, and the longest must be longer."
        )
    threshold = max(
        rare_count, math.ceil((num_chars + num_words * longest) / grams_per_length)
    )
    dictionary = GramDictionary(
        shortest, longest, overhang=int(math.log(threshold / rare_count, alphabet_size))
    )
    for _ in range(shortest, longest + 1):
        level = (
            _count_child_grams(words, dictionary)
            .where(F.col("n") > threshold)
            .toArrow()
        )
        if not len(level):
            break
        frequent = (*dictionary.frequent, level["gram"].to_numpy())
        counts = (*dictionary.counts, level["n"].to_numpy())
        dictionary = replace(dictionary, frequent=frequent, counts=counts)
    return dictionary


def _compute_word_stats(words: DataFrame) -> tuple[int, int, float]:
    """Return the word count, the character count and the effective alphabet size (at least 2).

    The effective alphabet size is the factor by which one more character makes a gram rarer. It is the inverse of the
    probability that two characters match, with one character sampled by hash from each word.
    """
    sampled_char = F.expr(
        "substring(text, 1 + pmod(hash(text), greatest(length(text), 1)), 1)"
    )
    char_stats = words.groupBy(sampled_char).agg(
        F.count("*").alias("n"), F.sum(F.length("text")).alias("letters")
    )
    num_words, num_chars, alphabet_size = char_stats.selectExpr(
        "sum(n)", "sum(letters)", "pow(sum(n), 2) / sum(pow(n, 2))"
    ).first()
    return num_words or 0, num_chars or 0, max(alphabet_size or 0, 2)


def _extend_gram_hashes(grams: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    return mix64(grams.view(np.uint64) + GOLDEN + code_points)


def _count_child_grams(words: DataFrame, dictionary: GramDictionary) -> DataFrame:
    broadcast_dictionary = words.sparkSession.sparkContext.broadcast(dictionary)

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = (
            count_unique(broadcast_dictionary.value.children(chunk["text"]))
            for chunk in iter_text_chunks(batches, CHUNK_BYTES)
        )
        return (
            pa.record_batch(list(counts), names=["gram", "n"])
            for counts in accumulate_counts(partial_counts, COUNT_BUFFER_GRAMS)
        )

    return (
        map_batches(words.select("text"), count_grams, "gram bigint, n bigint")
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
    )
