"""Encode text with two tokenizers: a byte-level BPE (A) and a SentencePiece model with byte fallback (B)."""

import os
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from artloom.llm.arrays import to_binary_array, lengths_to_offsets, sum_rows, spans
from artloom.llm.texts import SPACE, Words

CACHE_SLOTS = 1 << 21
CACHED_IDS = 1 << 24

_OF_B = np.uint32(1 << 31)
_SPACE_MARK = "▁"
# A byte-level vocabulary maps these bytes to themselves, and all others to characters starting at U+0100.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_HIDDEN = dict(enumerate(sorted(set(range(0x100)) - set(_VISIBLE)), 0x100))
# Synthetic text used to check that both tokenizers encode words independently of their context.
_PROBE = "It's 1,024  naïve\tWords.\n\n (x_y) isn't,\r\nof the e.g., a.b... 漢字 🙂 \xa0 é .\n   end. "


@dataclass(frozen=True)
class TokenBatch:
    """Flattened token ``ids`` for a batch of texts, with per-token byte ``ends`` and per-text ``offsets``."""

    ids: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class TokenizerPair:
    """Contents of the two vocabulary files. When broadcast, its ``encoder`` is reused across tasks."""

    byte_level: str
    sentence_piece: bytes

    @classmethod
    def from_files(
        cls, byte_level_path: str, sentence_piece_path: str
    ) -> "TokenizerPair":
        return cls(
            Path(byte_level_path).read_text(encoding="utf-8"),
            Path(sentence_piece_path).read_bytes(),
        )

    @cached_property
    def encoder(self) -> "PairEncoder":
        return PairEncoder(self)


class PairEncoder:
    """Encodes text with both tokenizers, prepending a space for A to match the one B adds automatically.

    Neither tokenizer type merges across the start of a word or its trailing punctuation, so these segments are encoded
    once and cached by hash. Falls back to encoding whole texts if a probe shows this does not hold for the pair.
    """

    def __init__(self, pair: TokenizerPair):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = Tokenizer.from_str(pair.byte_level)
        self._b = SentencePieceProcessor(model_proto=pair.sentence_piece)
        self._a.encode_special_tokens = True
        tokens = (
            self._a.id_to_token(token_id) or ""
            for token_id in range(self._a.get_vocab_size())
        )
        self.bytes_a = pa.array(
            [token.translate(_HIDDEN).encode("latin-1", "replace") for token in tokens]
        )
        self.bytes_b = pa.array(
            [
                self._piece_bytes(token_id)
                for token_id in range(self._b.get_piece_size())
            ]
        )
        self._keys = np.zeros(CACHE_SLOTS, np.uint64)
        self._places = np.zeros(CACHE_SLOTS, np.int64)
        self._stored = np.zeros(CACHED_IDS, np.uint32)
        self._used = 0
        by_segment = self._by_segment(*_concat_with_spaces([_PROBE.encode()]))
        by_text = self._whole([_PROBE])
        self.remembers_words = all(
            np.array_equal(actual[0], expected[0])
            for actual, expected in zip(by_segment, by_text)
        )

    def encode(self, texts: pa.Array) -> tuple[TokenBatch, TokenBatch]:
        """Return both encodings. Texts that are null, empty or fail to round-trip through either get no tokens."""
        data, text_offsets = _concat_with_spaces(
            texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        )
        encodings = (
            self._by_segment(data, text_offsets)
            if self.remembers_words
            else self._whole(texts.to_pylist())
        )
        is_lossless, token_sizes = np.ones(len(texts), bool), []
        for (ids, offsets), vocabulary in zip(encodings, (self.bytes_a, self.bytes_b)):
            _, ends, decoded = vocabulary.take(ids).buffers()
            ends, decoded = (
                np.frombuffer(ends, np.int32, len(ids) + 1),
                decoded.to_pybytes(),
            )
            bounds = zip(
                pairwise(ends[offsets].tolist()), pairwise(text_offsets.tolist())
            )
            is_lossless &= np.array(
                [decoded[slice(*out)] == data[slice(*src)] for out, src in bounds], bool
            )
            token_sizes.append(np.diff(ends))

        def filter_lossless(
            ids: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
        ) -> TokenBatch:
            mask = np.repeat(is_lossless, np.diff(offsets))
            return TokenBatch(
                ids[mask],
                np.cumsum(sizes[mask], dtype=np.int32),
                lengths_to_offsets(np.diff(offsets) * is_lossless),
            )

        return filter_lossless(*encodings[0], token_sizes[0]), filter_lossless(
            *encodings[1], token_sizes[1]
        )

    def _piece_bytes(self, number: int) -> bytes:
        piece = self._b.id_to_piece(number)
        return (
            bytes.fromhex(piece[3:5])
            if self._b.is_byte(number)
            else piece.replace(_SPACE_MARK, " ").encode()
        )

    def _whole(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        ids_a = [
            self._a.encode(f" {text}", add_special_tokens=False).ids if text else []
            for text in texts
        ]
        return [
            _flatten_token_ids(ids_a),
            _flatten_token_ids([self._b.encode(text or "") for text in texts]),
        ]

    def _by_segment(
        self, data: bytes, text_offsets: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        segments = _split_segments(np.frombuffer(data, np.uint8), text_offsets)
        entries = self._locate(segments)
        lengths = entries & 0xFFFFFFFF
        ids = self._stored[spans(entries >> 32, lengths)]
        offsets = lengths_to_offsets(lengths)[segments.offsets]
        is_b_token = ids >= _OF_B
        offsets_b = lengths_to_offsets(sum_rows(is_b_token, offsets))
        return [
            (ids[~is_b_token], offsets - offsets_b),
            (ids[is_b_token] - _OF_B, offsets_b),
        ]

    def _locate(self, segments: Words) -> np.ndarray:
        """Return each segment's cache entry as ``offset << 32 | token_count``. A full cache is cleared first."""
        if self._used >= CACHED_IDS:
            self._keys[:], self._used = 0, 0
        hashes = segments.hashes()
        slots = hashes.view(np.int64) & (CACHE_SLOTS - 1)
        entries = self._places[slots]
        misses = np.flatnonzero(self._keys[slots] != hashes)
        _, first_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        new = misses[first_idx]
        segment_bytes = segments.data[
            spans(segments.starts[new], segments.lengths[new])
        ]
        new_segments = to_binary_array(
            segment_bytes, lengths_to_offsets(segments.lengths[new])
        ).cast(pa.string())
        ids, offsets = self._encode_segments(
            new_segments.to_numpy(zero_copy_only=False).tolist()
        )
        if self._used + len(ids) > len(self._stored):
            self._stored = np.pad(
                self._stored, (0, self._used + len(ids) - len(self._stored))
            )
        self._stored[self._used : self._used + len(ids)] = ids
        packed = (self._used + offsets[:-1]) << 32 | np.diff(offsets)
        self._keys[slots[new]], self._places[slots[new]], entries[misses] = (
            hashes[new],
            packed,
            packed[inverse],
        )
        self._used += len(ids)
        return entries

    def _encode_segments(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each segment as its A ids followed by its B ids. A leading newline absorbs B's prefix space."""
        ids_a = (
            encoding.ids
            for encoding in self._a.encode_batch_fast(
                segments, add_special_tokens=False
            )
        )
        ids_b = (
            ids[2:]
            for ids in self._b.encode(
                [f"\n{segment}" for segment in segments], num_threads=1
            )
        )
        ids, offsets = _flatten_token_ids(list(chain.from_iterable(zip(ids_a, ids_b))))
        ids[spans(offsets[1::2], np.diff(offsets)[1::2])] |= _OF_B
        return ids, offsets[::2]


def _concat_with_spaces(texts: list[bytes | None]) -> tuple[bytes, np.ndarray]:
    """Concatenate non-empty texts, each space-prefixed, and pad with eight spaces. Also return all text offsets."""
    data = b" ".join([b"", *filter(None, texts), b" " * 7])
    return data, lengths_to_offsets([len(text) + 1 if text else 0 for text in texts])


def _split_segments(data: np.ndarray, text_offsets: np.ndarray) -> Words:
    """Split before a word's leading space, and between a lowercase letter and a period or comma."""
    is_space = data == SPACE
    is_printable = data - np.uint8(0x21) < 0x5E
    is_word_start = (
        is_space[1:-1] & ~is_space[:-2] & (is_printable[:-2] | is_printable[2:])
    )
    is_word_end = ((data[1:-1] == ord(".")) | (data[1:-1] == ord(","))) & (
        data[:-2] - np.uint8(ord("a")) < 26
    )
    is_boundary = np.append(False, is_word_start | is_word_end)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary[: text_offsets[-1] + 1])
    return Words(
        data,
        boundaries[:-1],
        np.diff(boundaries),
        np.searchsorted(boundaries, text_offsets),
    )


def _flatten_token_ids(encoded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(np.fromiter(map(len, encoded), np.int64, len(encoded)))
    return np.fromiter(chain.from_iterable(encoded), np.uint32, offsets[-1]), offsets
