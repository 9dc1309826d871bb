"""Tokenize text using a ``tokenizers`` vocabulary file, with a per-worker cache of token ids by word."""

import os
import re
from array import array
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from string import ascii_letters, whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from artloom.llm.arrays import to_binary_array, lengths_to_offsets, spans
from artloom.llm.texts import Words

CACHE_SLOTS = 1 << 21
CACHED_IDS = 1 << 22

_PLAIN_LETTERS = ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f"[{_PLAIN_LETTERS}]+")
_MARKS = b".,"
_KEEP_CASE = bytes.maketrans(whitespace.encode(), b" " * len(whitespace))
# Synthetic text used to check whether whitespace or adjacent words affect how a word is encoded.
_PROBE = f" It's 1,024  naïve\tWords.\n\n(x_y) isn't\r\ncamelCase, é ́e a.b 漢字 {_PLAIN_LETTERS}. "


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def make_encoder_loader(
    spark: SparkSession, path: str, end_id: int
) -> Callable[[], "Encoder"]:
    """Return a function that loads the encoder inside a task. Only the driver needs the vocabulary file.

    The encoder is cached on a broadcast value, so a worker reuses it across tasks and frees it when other work arrives.
    """
    broadcast_vocab = spark.sparkContext.broadcast(
        _Vocabulary(Path(path).read_text(encoding="utf-8"), end_id)
    )
    return lambda: broadcast_vocab.value.encoder


@dataclass(frozen=True)
class _Vocabulary:
    definition: str
    end_id: int

    @cached_property
    def encoder(self) -> "Encoder":
        return Encoder(self.definition, self.end_id)


class Encoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` followed by ``end_id``.

    Tokenizers that lowercase, drop whitespace and split on punctuation encode words independently of context. Since
    words repeat throughout a corpus, their ids are cached. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = self._tokenizer.model
        self._end_id = end_id
        self._cache = _WordCache()
        self._symbols = {
            ord(letter): self._model_symbols(letter) for letter in _PLAIN_LETTERS
        }
        self._mark_ids = np.zeros(256, np.uint32)
        self._mark_ids[list(_MARKS)] = [
            sum(self._library_ids(chr(punct))[:1]) for punct in _MARKS
        ]
        self.remembers_words = self._by_word(pa.array([_PROBE]))[
            0
        ].tolist() == self._library_ids(_PROBE)
        self.largest_id = max(end_id, *self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened uint32 token ids and per-text offsets. Null texts are treated as empty."""
        if self.remembers_words:
            ids, offsets = self._by_word(texts)
        else:
            ids, offsets = _flatten_token_ids(
                map(self._library_ids, texts.fill_null("").to_pylist())
            )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts word by word. ``Word``, ``word.`` and ``word,`` all share the cache entry for ``word``."""
        words = Words.of(texts, _KEEP_CASE)
        data = words.data.copy()
        last_idx = words.starts + words.lengths - 1
        data[
            words.starts[
                (data[words.starts] - ord("A") < 26) & (data[words.starts + 1] < 128)
            ]
        ] += 32
        has_punct = np.isin(data[last_idx], np.frombuffer(_MARKS, np.uint8)) & (
            data[last_idx - 1] - ord("a") < 26
        )
        normalized_words = Words(
            data, words.starts, words.lengths - has_punct, words.offsets
        )

        starts, lengths = self._cache.locate(normalized_words, self._word_ids)
        lengths += has_punct
        ids = self._cache.ids.take(spans(starts, lengths), mode="clip")
        offsets = lengths_to_offsets(lengths)
        ids[offsets[1:][has_punct] - 1] = self._mark_ids[data[last_idx[has_punct]]]
        return ids, offsets[words.offsets]

    def _word_ids(self, word: str) -> list[int]:
        """Encode one word, skipping normalization and pre-tokenization if it contains only ``_PLAIN_LETTERS``."""
        if _PLAIN_WORD.fullmatch(word):
            return [
                token.id
                for token in self._model.tokenize(word.translate(self._symbols))
            ]
        return self._library_ids(word)

    def _library_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _model_symbols(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))
            if pre_tokenizer
            else letter
        )


class _WordCache:
    """Direct-mapped cache of token ids by 64-bit word hash. New words overwrite their slot; cleared when full."""

    def __init__(self):
        self._keys = np.zeros(CACHE_SLOTS, np.uint64)
        self._places = np.zeros(CACHE_SLOTS, np.int64)
        self.ids = np.zeros(CACHED_IDS, np.uint32)
        self._used = 0

    def locate(
        self, words: Words, encode: Callable[[str], list[int]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start offset in ``ids`` and its token count, encoding any cache misses first."""
        if self._used >= CACHED_IDS:
            self._keys[:], self._used = 0, 0
        hashes = words.hashes()
        slots = hashes.view(np.int64) & (CACHE_SLOTS - 1)
        entries = self._places[slots]
        misses = np.flatnonzero(self._keys[slots] != hashes)

        _, first_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        new = misses[first_idx]
        word_bytes = words.data[spans(words.starts[new], words.lengths[new])]
        new_words = to_binary_array(
            word_bytes, lengths_to_offsets(words.lengths[new])
        ).cast(pa.string())
        ids, offsets = _flatten_token_ids(
            map(encode, new_words.to_numpy(zero_copy_only=False))
        )
        if self._used + len(ids) > len(self.ids):
            self.ids = np.pad(self.ids, (0, self._used + len(ids) - len(self.ids)))
        self.ids[self._used : self._used + len(ids)] = ids
        packed = (self._used + offsets[:-1]) << 32 | np.diff(offsets)
        self._keys[slots[new]], self._places[slots[new]], entries[misses] = (
            hashes[new],
            packed,
            packed[inverse],
        )
        self._used += len(ids)
        return entries >> 32, entries & 0xFFFFFFFF


def _flatten_token_ids(encoded: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, offsets = array("I"), [0]
    for token_ids in encoded:
        ids.fromlist(token_ids)
        offsets.append(len(ids))
    return np.frombuffer(ids, np.uint32), np.array(offsets)
