"""Encode exact word trigrams as 63-bit keys without requiring the full vocabulary in any task.

The most frequent tokens have global ids. Every other token gets a *local* id based on its index in a list of token
hashes stored alongside the keys. Local ids are remapped whenever keys are split into shuffle messages or recombined.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artloom.llm.arrays import to_binary_array, lengths_to_offsets, runs

ID_BITS = 21
ID_MASK = (1 << ID_BITS) - 1
FIRST_LOCAL_ID = 1 << 19
# Three reserved ids summarize a context's next tokens that are counted elsewhere. Their counts are the total
# occurrences of those tokens, the occurrences of the ones frequent enough to keep, and the distinct number kept.
ELSEWHERE, KEPT_ELSEWHERE, KINDS_ELSEWHERE = range(FIRST_LOCAL_ID - 3, FIRST_LOCAL_ID)
MAX_FREQUENT_TOKENS = ELSEWHERE
END = 0
BATCH_TOKENS = 1 << 18
SALTS_PER_SHARD = 4

_SHIFTS = np.arange(3) * ID_BITS
_LOCAL_ID_MASK = int(((ID_MASK & -FIRST_LOCAL_ID) << _SHIFTS).sum())


def encode_trigram_keys(
    earlier: np.ndarray, previous: np.ndarray, predicted: np.ndarray | int
) -> np.ndarray:
    """Pack token ids into keys that sort by context (nearest token first), then by the predicted token."""
    return (previous << ID_BITS | earlier) << ID_BITS | predicted


class LocalIds:
    """The local ids in ``keys``: ``places`` holds their key indices and ``numbers`` their rare-token list indices."""

    def __init__(self, keys: np.ndarray):
        self._keys = keys
        self._holders = np.flatnonzero(keys & _LOCAL_ID_MASK)
        self._fields = keys[self._holders, None] >> _SHIFTS & ID_MASK
        self._cells = np.nonzero(self._fields >= FIRST_LOCAL_ID)
        self.places, self.numbers = (
            self._holders[self._cells[0]],
            self._fields[self._cells] - FIRST_LOCAL_ID,
        )

    def renumbered(self, rare_indices: np.ndarray) -> np.ndarray:
        if FIRST_LOCAL_ID + rare_indices.max(initial=0) > ID_MASK:
            raise ValueError(
                "A shard holds more rare tokens than its keys can tell apart. Lower shard_tokens."
            )
        keys = self._keys.copy()
        fields = self._fields.copy()
        fields[self._cells] = FIRST_LOCAL_ID + rare_indices
        keys[self._holders] = (fields << _SHIFTS).sum(axis=1)
        return keys


class Trigrams(NamedTuple):
    """Trigram keys with optional ``counts``. ``rare`` holds the sorted hashes of the tokens that have local ids."""

    keys: np.ndarray
    rare: np.ndarray
    counts: np.ndarray | None = None

    @classmethod
    def unpacked(
        cls, keys: bytes, rare: bytes, counts: bytes | None = None
    ) -> "Trigrams":
        if counts is None:
            return cls(
                _delta_decode_keys(_decompress_ints(keys)),
                np.frombuffer(rare, np.int64),
            )
        return cls(
            _decompress_ints(keys).cumsum(),
            np.frombuffer(rare, np.int64),
            _decompress_ints(counts),
        )

    @classmethod
    def pooled(cls, batches: Sequence["Trigrams"]) -> "Trigrams":
        """Concatenate the keys of all batches and remap their local ids to a single rare-token list."""
        keys, rare_lists, _ = zip(*batches)
        rare, rare_indices = np.unique(np.concatenate(rare_lists), return_inverse=True)
        local_ids = LocalIds(np.concatenate(keys))
        batch_ids = (
            np.searchsorted(
                lengths_to_offsets(list(map(len, keys))), local_ids.places, side="right"
            )
            - 1
        )
        return cls(
            local_ids.renumbered(
                rare_indices[
                    lengths_to_offsets(list(map(len, rare_lists)))[batch_ids]
                    + local_ids.numbers
                ]
            ),
            rare,
        )

    def messages(
        self, destinations: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, dict[str, pa.Array]]:
        """Partition the keys by ``destinations`` and serialize them for the shuffle.

        Return the distinct destinations, the number of keys for each, and the binary columns that ``unpacked`` decodes.
        """
        order = np.argsort(
            destinations.astype(np.min_scalar_type(destinations.max(initial=0))),
            kind="stable",
        )
        starts, sizes = runs(destinations[order])
        local_ids = LocalIds(self.keys[order])
        offsets = lengths_to_offsets(sizes)
        message_ids = np.searchsorted(offsets, local_ids.places, side="right") - 1
        used_ids, rare_indices = np.unique(
            message_ids << ID_BITS | local_ids.numbers, return_inverse=True
        )
        rare_offsets = np.searchsorted(used_ids, np.arange(len(offsets)) << ID_BITS)
        keys = local_ids.renumbered(rare_indices - rare_offsets[message_ids])
        slices = list(map(slice, offsets, offsets[1:]))
        # Delta-encode against the previous key: subtract for sorted keys with counts, XOR for keys in text order.
        previous_keys = np.roll(keys, 1)
        previous_keys[starts] = 0
        deltas = (
            keys ^ _next_context(previous_keys)
            if self.counts is None
            else keys - previous_keys
        )
        columns = {
            "trigrams": pa.array(
                [_compress_ints(deltas[rows]) for rows in slices], pa.binary()
            ),
            "rare": to_binary_array(self.rare[used_ids & ID_MASK], rare_offsets),
        }
        if self.counts is not None:
            counts = self.counts[order]
            columns["counts"] = pa.array(
                [_compress_ints(counts[rows]) for rows in slices], pa.binary()
            )
        return destinations[order[starts]], sizes, columns


EMPTY_TRIGRAMS = Trigrams(*np.zeros((3, 0), np.int64))


def merge_trigram_counts(
    batches: Iterable[Trigrams], max_entries: float = math.inf
) -> Iterator[Trigrams]:
    """Sum partial counts into batches of distinct, sorted keys. ``max_entries`` is a soft limit on the batch size."""
    pending = [EMPTY_TRIGRAMS]
    merged_size = 0
    pending_size = 0
    for batch in batches:
        pending.append(batch)
        pending_size += len(batch.keys) + len(batch.rare)
        if pending_size > min(max_entries, 2 * merged_size + (1 << 20)):
            pending = [_merged(pending)]
            merged_size = pending_size = len(pending[0].keys) + len(pending[0].rare)
            if 2 * merged_size >= max_entries:
                yield pending[0]
                pending = [EMPTY_TRIGRAMS]
                merged_size = 0
                pending_size = 0
    yield _merged(pending)


def _merged(batches: Sequence[Trigrams]) -> Trigrams:
    keys, rare, _ = Trigrams.pooled(batches)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    counts = np.concatenate([batch.counts for batch in batches])[order]
    starts, _ = runs(keys)
    return Trigrams(keys[starts], rare, np.add.reduceat(counts, starts))


@dataclass(frozen=True)
class Vocabulary:
    """The hashes of the frequent ``tokens`` and their ``counts``, indexed by id in descending order of frequency.

    Contexts that end in one of the most frequent tokens are *salted* across the number of shards given in ``spreads``,
    whose last entry is 1. ``totals`` holds the training token count, the distinct token count and the shard count.
    """

    tokens: np.ndarray
    counts: np.ndarray
    spreads: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(
        cls, token_counts: DataFrame, shard_tokens: int, max_frequent_tokens: int
    ) -> "Vocabulary":
        """Build a vocabulary from the count ``n`` of each ``token``.

        Tokens are bucketed by log2 of their count. Whole buckets get global ids, most frequent first, while they fit.
        """
        log2_bucket = F.expr("length(bin(n))")
        histogram = (
            token_counts.groupBy(log2_bucket).agg(F.count("*"), F.sum("n")).collect()
        )
        buckets, distinct_counts, occurrences = (
            np.array(sorted(histogram, reverse=True), np.int64).reshape(-1, 3).T
        )
        is_rare = distinct_counts.cumsum() > min(
            max_frequent_tokens, MAX_FREQUENT_TOKENS
        )
        frequent = token_counts.where(
            log2_bucket > int(buckets[is_rare].max(initial=0))
        ).toArrow()
        frequent = frequent.sort_by([("n", "descending"), ("token", "ascending")])
        # A rare token takes a local id in up to three shards, so give it extra weight when sizing them.
        num_shards = max(
            1,
            math.ceil(
                (occurrences.sum() + 3 * occurrences[is_rare].sum()) / shard_tokens
            ),
        )
        salt_counts = np.minimum(
            -(-SALTS_PER_SHARD * frequent["n"].to_numpy() // shard_tokens), num_shards
        )
        totals = np.array([occurrences.sum(), distinct_counts.sum(), num_shards])
        return cls(
            frequent["token"].to_numpy(),
            frequent["n"].to_numpy(),
            np.append(salt_counts[salt_counts > 1], 1),
            totals,
        )

    @property
    def salted(self) -> int:
        """The number of salted tokens. All ids below this value are salted."""
        return len(self.spreads) - 1

    def ids(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the id of each token and the sorted hashes of the tokens that were assigned local ids."""
        ids = self._index.get_indexer(tokens)
        is_rare = ids < 0
        rare, rare_indices = np.unique(tokens[is_rare], return_inverse=True)
        ids[is_rare] = FIRST_LOCAL_ID + rare_indices
        return ids, rare

    def hashes(self, ids: np.ndarray, rare: np.ndarray) -> np.ndarray:
        """Map ``ids`` back to token hashes, which are consistent across tasks."""
        tokens = self.tokens.take(ids, mode="clip") if len(self.tokens) else ids.copy()
        is_local = ids >= FIRST_LOCAL_ID
        tokens[is_local] = rare[ids[is_local] - FIRST_LOCAL_ID]
        return tokens

    def portions(self, tokens: np.ndarray) -> Iterator[Trigrams]:
        """Yield one trigram per token in batches of ``BATCH_TOKENS``. Each text is left-padded with end tokens."""
        padded = np.concatenate([[END, END], tokens])
        for start in range(0, len(tokens), BATCH_TOKENS):
            batch = padded[start : start + BATCH_TOKENS + 2]
            ids, rare = self.ids(batch)
            yield Trigrams(
                encode_trigram_keys(
                    np.where(batch[1:-1] == END, ids[1:-1], ids[:-2]),
                    ids[1:-1],
                    ids[2:],
                ),
                rare,
            )

    def shards(self, trigrams: Trigrams) -> np.ndarray:
        """Assign each trigram to a shard by hashing its previous token.

        Hot tokens are salted with the token before them, so each two-token context stays in a single shard.
        """
        previous = trigrams.keys >> 2 * ID_BITS
        shard_keys = self.hashes(previous, trigrams.rare) >> 2
        salted = np.flatnonzero(previous < self.salted)
        earlier = self.hashes(trigrams.keys[salted] >> ID_BITS & ID_MASK, trigrams.rare)
        shard_keys[salted] += earlier % self.spreads[previous[salted]]
        return shard_keys % self.totals[2]

    def are_strays(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the keys in which a rare token follows a salted token.

        A salted context has more distinct next tokens than a single task can count.
        """
        return (keys >> 2 * ID_BITS < self.salted) & (keys & ID_MASK >= FIRST_LOCAL_ID)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.tokens)


@lru_cache
def _get_codecs() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    return zstandard.ZstdCompressor(1), zstandard.ZstdDecompressor()


def _compress_ints(values: np.ndarray) -> bytes:
    """Split small integers into byte planes and compress them to reduce shuffle size."""
    return _get_codecs()[0].compress(values.view(np.uint8).reshape(-1, 8).T.tobytes())


def _decompress_ints(compressed: bytes) -> np.ndarray:
    planes = np.frombuffer(_get_codecs()[1].decompress(compressed), np.uint8).reshape(
        8, -1
    )
    return np.frombuffer(planes.T.tobytes(), np.int64)


def _next_context(keys: np.ndarray) -> np.ndarray:
    return encode_trigram_keys(keys >> 2 * ID_BITS, keys & ID_MASK, 0)


def _delta_decode_keys(deltas: np.ndarray) -> np.ndarray:
    """Decode keys stored as XOR deltas against the ``_next_context`` of the previous key."""
    keys = deltas.copy()
    keys[1:] ^= (keys[:-1] & ID_MASK) << 2 * ID_BITS
    keys[1:] ^= keys[:-1] >> 2 * ID_BITS << ID_BITS
    return keys
