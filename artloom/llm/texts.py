"""Vectorized text processing on NumPy arrays of bytes and words, avoiding per-word Python overhead."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from string import ascii_letters, digits, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from artloom.llm.arrays import GOLDEN, mix64, lengths_to_offsets, runs, spans
from artloom.operators.tasks import map_batches

CHUNK_BYTES = 1 << 20
SPACE = ord(" ")
BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def _build_translation_table(is_word_character: Callable[[str], bool]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII word separators to spaces."""
    return bytes(
        byte if byte > 127 or is_word_character(chr(byte)) else SPACE
        for byte in range(256)
    ).lower()


NON_SPACE = _build_translation_table(lambda char: char not in whitespace)
ALPHANUMERIC = _build_translation_table(lambda char: char in ascii_letters + digits)
LETTERS = _build_translation_table(lambda char: char in ascii_letters)


def concat_text_bytes(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return one byte array of the translated, space-padded texts and their offsets. Nulls are treated as empty."""
    raw = texts.cast(pa.large_binary()).fill_null(b"")
    data = b" ".join([b"", *raw.to_numpy(zero_copy_only=False), b" " * 8]).translate(
        translation_table
    )
    return np.frombuffer(data, np.uint8), lengths_to_offsets(
        pc.binary_length(raw).to_numpy() + 1
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a uint64 view whose element ``i`` holds bytes ``i`` through ``i + 7``."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


@dataclass(frozen=True)
class Words:
    """Flattened words for a batch of texts. The words of text ``t`` are at ``offsets[t]:offsets[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        data, text_offsets = concat_text_bytes(texts, translation_table)
        in_word = data != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[::2] + 1
        return cls(
            data,
            starts,
            boundaries[1::2] - boundaries[::2],
            np.searchsorted(starts, text_offsets),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a 64-bit hash over all bytes of each selected word. Hashes are deterministic across processes."""
        starts = self.starts[selection]
        lengths = self.lengths[selection]
        blocks = sliding_uint64_view(self.data)

        def hash_blocks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            return mix64(
                (blocks[positions] & BYTE_MASKS[np.minimum(bytes_left, 8)])
                + bytes_left.view("u8") * GOLDEN
            )

        hashes = hash_blocks(starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        n_extra = (lengths[long_idx] - 1) >> 3
        offset = spans(1, n_extra) << 3
        tail_hashes = hash_blocks(
            np.repeat(starts[long_idx], n_extra) + offset,
            np.repeat(lengths[long_idx], n_extra) - offset,
        )
        hashes[long_idx] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(n_extra)[:-1]
        )
        return hashes


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``chunk_bytes`` of ``text`` to bound memory use. Individual texts are never split."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, n_rows in zip(
            *runs(lengths_to_offsets(lengths)[:-1] // chunk_bytes)
        ):
            yield batch.slice(start, n_rows)


def map_text_column(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    output_ddl: str,
    keep: Sequence[str],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of ``text`` and return the ``keep`` columns followed by the ``output_ddl`` columns.

    Requires no shuffle and reads no other columns. An output column replaces a ``keep`` column of the same name.
    """
    output_schema = StructType.fromDDL(output_ddl)
    keep = [name for name in keep if name.lower() not in output_schema.names]
    input_df = docs.select(*(f"`{name}`" for name in dict.fromkeys([*keep, "text"])))
    schema = StructType([input_df.schema[name] for name in keep] + output_schema.fields)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, chunk_bytes):
            yield pa.record_batch(
                [*chunk.select(keep).columns, *func(chunk["text"])], names=schema.names
            )

    return map_batches(input_df, process_partition, schema)
