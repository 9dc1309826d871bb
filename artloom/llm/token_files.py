"""Binary storage for a tokenized corpus, with each document compressed independently using a shared dictionary.

Short documents have too little context to compress well, and compressing many together would force readers to
decompress all of them to access one. A zstandard dictionary trained on token id arrays supplies the context instead.

A corpus folder contains ``dictionary.zstd``, the token files, and the Parquet table ``manifest``, which lists the files
in order. Only listed files are read, so orphan files from failed tasks are harmless. File layout (little-endian)::

    header   "ATK1", bytes per id (uint32), SHA-256 of the dictionary
    frames   one zstandard frame per document
    index    per document: doc_id (int64), has_id (bool), offset and size of its frame, number of ids (int64 each)
    footer   number of documents (uint64)
"""

import hashlib
import struct
import warnings
from collections.abc import Callable, Iterator
from itertools import chain, count
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from artloom.llm.arrays import to_binary_array, lengths_to_offsets, runs
from artloom.llm.gathering import sample_by_hash
from artloom.llm.store import create_folder
from artloom.llm.texts import map_text_column, iter_text_chunks
from artloom.llm.tokenization import Encoder, make_encoder_loader
from artloom.operators.tasks import arrow_schema, map_batches, iter_records, to_batches
from artloom.sources.paths import arrow_path, qualify_path, write_bytes
from artloom.sources.tables import write_table

DICTIONARY_FILE = "dictionary.zstd"
DICTIONARY_BYTES = 110 << 10
# Dictionary training limits: code points per sampled text, and bytes of token ids per training example.
EXCERPT_LENGTH, EXAMPLE_BYTES = 8 << 10, 1 << 10
READ_BATCH_TOKENS = 1 << 20
COMPRESSION_LEVEL = 3

_MAGIC = b"ATK1"
_HEADER = struct.Struct("<4sI32s")
_FOOTER = struct.Struct("<Q")
_INDEX_ENTRY = struct.Struct("<q?qqq")
_INDEX_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("offset", "<i8"),
        ("size", "<i8"),
        ("n_tokens", "<i8"),
    ]
)
_MANIFEST_SCHEMA = "part int, number int, file string, first_id bigint, last_id bigint, n_documents bigint, n_tokens bigint"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sample_size: int = 2000,
    file_bytes: int = 256 << 20,
) -> DataFrame:
    """Tokenize ``text`` with the vocabulary at ``tokenizer_path``, write to a new ``folder`` and return the manifest.

    Documents are written in ascending ``doc_id`` order, each followed by ``end_id``. The dictionary is trained on
    ``sample_size`` documents, using excerpts of long ones. If the sample is too small to train on, a warning is issued
    and the raw token ids are used as the dictionary. Documents are range-partitioned in a single shuffle, and each task
    writes files of up to roughly ``file_bytes``.

    Null or empty texts are encoded as just ``end_id``, and each text is one frame regardless of length. All rows are
    written, including duplicates; ties on ``doc_id`` are ordered by text hash, and null ids sort first. Empty input
    gives an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    get_encoder = make_encoder_loader(spark, tokenizer_path, end_id)
    id_dtype = np.dtype("<u2" if get_encoder().largest_id < 1 << 16 else "<u4")
    folder = create_folder(spark, folder)
    dictionary = _train_dictionary(docs, sample_size, get_encoder, id_dtype)
    write_bytes(spark, f"{folder}/{DICTIONARY_FILE}", dictionary)
    header = _HEADER.pack(
        _MAGIC, id_dtype.itemsize, hashlib.sha256(dictionary).digest()
    )
    manifest_schema = arrow_schema(_MANIFEST_SCHEMA)

    def iter_frames(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, int, bytes]]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, zstd_dict, write_checksum=True, write_dict_id=False
        )
        for chunk in iter_text_chunks(batches):
            ids, offsets = get_encoder().encode(chunk["text"])
            for doc_id, token_ids in zip(
                chunk["doc_id"].to_pylist(),
                np.split(ids.astype(id_dtype), offsets[1:-1]),
            ):
                yield doc_id, len(token_ids), compressor.compress(token_ids)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        frames = iter_frames(batches)
        for file_number, first_frame in zip(count(), frames):
            name = f"tokens-{partition_id:06d}-{file_number:04d}-{uuid4().hex}.bin"
            file_stats = _write_file(
                folder, name, header, chain([first_frame], frames), file_bytes
            )
            yield from to_batches(
                [(partition_id, file_number, name, *file_stats)], manifest_schema
            )

    sort_keys = ["doc_id", F.xxhash64("text")]
    files = map_batches(
        docs.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        write_partition,
        _MANIFEST_SCHEMA,
    )
    start = F.sum("n_tokens").over(Window.orderBy("part", "number")) - F.col("n_tokens")
    return write_table(files.withColumn("start", start), folder, "manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset) and ``token_ids`` (little-endian uint32)."""
    folder, manifest = qualify_path(spark, folder), spark.read.parquet(
        f"{folder}/manifest"
    ).select("file", "start")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, start in (
            record
            for batch in batches
            for record in iter_records(batch, ["file", "start"])
        ):
            file = TokenFile(folder, name)
            token_offsets = lengths_to_offsets(file.index["n_tokens"])[:-1]
            for first, length in zip(*runs(token_offsets // READ_BATCH_TOKENS)):
                entries = file.index[first : first + length]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            entries["doc_id"].copy(), mask=~entries["has_id"]
                        ),
                        "start": start + token_offsets[first : first + length],
                        "token_ids": to_binary_array(
                            file.read(entries), lengths_to_offsets(entries["n_tokens"])
                        ),
                    }
                )

    partitioned_manifest = manifest.repartition(max(manifest.count(), 1))
    return map_batches(
        partitioned_manifest,
        read_partition,
        "doc_id bigint, start bigint, token_ids binary",
    )


def read_document(spark: SparkSession, folder: str, doc_id: int) -> np.ndarray:
    """Return one document's token ids, reading only its frame. Raises ``KeyError`` if ``doc_id`` is not found."""
    manifest = spark.read.parquet(f"{folder}/manifest")
    manifest_entry = (
        manifest.filter(F.col("last_id") >= doc_id).orderBy("start").first()
    )
    if manifest_entry is None:
        raise KeyError(doc_id)
    return TokenFile(qualify_path(spark, folder), manifest_entry.file).document(doc_id)


class TokenFile:
    """Random-access reader for a token file. Validates that the dictionary matches the one used to write the file."""

    def __init__(self, folder: str, name: str):
        self._filesystem, root = arrow_path(folder)
        self._path = f"{root}/{name}"
        with self._filesystem.open_input_file(f"{root}/{DICTIONARY_FILE}") as stream:
            dictionary = stream.read()
        with self._filesystem.open_input_file(self._path) as stream:
            magic, bytes_per_id, fingerprint = _HEADER.unpack(stream.read(_HEADER.size))
            if magic != _MAGIC or fingerprint != hashlib.sha256(dictionary).digest():
                raise ValueError(
                    f"{name} is not a token file that was written with the dictionary in {folder}."
                )
            index_end = stream.size() - _FOOTER.size
            index_bytes = (
                _FOOTER.unpack(stream.read_at(_FOOTER.size, index_end))[0]
                * _INDEX_DTYPE.itemsize
            )
            self.index = np.frombuffer(
                stream.read_at(index_bytes, index_end - index_bytes), _INDEX_DTYPE
            )
        self._id_type = np.dtype(f"<u{bytes_per_id}")
        self._decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )

    def read(self, entries: np.ndarray) -> np.ndarray:
        """Return the concatenated token ids for consecutive index ``entries``."""
        with self._filesystem.open_input_file(self._path) as stream:
            compressed = np.frombuffer(
                stream.read_at(entries["size"].sum(), entries["offset"][0]), np.uint8
            )
        frames = np.split(compressed, np.cumsum(entries["size"])[:-1])
        return np.frombuffer(
            b"".join(map(self._decompressor.decompress, frames)), self._id_type
        ).astype("<u4")

    def document(self, doc_id: int) -> np.ndarray:
        entries_with_id = self.index[np.searchsorted(self.index["has_id"], True) :]
        entry = entries_with_id[np.searchsorted(entries_with_id["doc_id"], doc_id) :][
            :1
        ]
        if entry["doc_id"].tolist() != [doc_id]:
            raise KeyError(doc_id)
        return self.read(entry)


def _train_dictionary(
    docs: DataFrame,
    sample_size: int,
    get_encoder: Callable[[], Encoder],
    id_dtype: np.dtype,
) -> bytes:
    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = get_encoder().encode(texts)
        return [to_binary_array(ids.astype(id_dtype), offsets)]

    start_expr = f"1 + int(pmod(xxhash64(text), greatest(length(text) - {EXCERPT_LENGTH} + 1, 1)))"
    excerpts = docs.selectExpr(
        "doc_id", f"substring(text, {start_expr}, {EXCERPT_LENGTH}) AS text"
    )
    sample = sample_by_hash(excerpts, ["doc_id"], sample_size)
    encoded_docs = (
        map_text_column(sample, encode_batch, "ids binary", [])
        .toArrow()["ids"]
        .to_pylist()
    )
    examples = [
        ids[i : i + EXAMPLE_BYTES]
        for ids in encoded_docs
        for i in range(0, len(ids), EXAMPLE_BYTES)
    ]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, examples, k=200, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError as exc:
        warnings.warn(
            f"No dictionary can be trained on {len(examples)} examples, so they serve as one: {exc}"
        )
        return bytes(8) + b"".join(examples)[-DICTIONARY_BYTES:]


def _write_file(
    folder: str,
    name: str,
    header: bytes,
    frames: Iterator[tuple[int | None, int, bytes]],
    file_bytes: int,
) -> tuple[int | None, int | None, int, int]:
    """Write ``frames`` until the file is full. Return its first and last doc ids, document count and token count."""
    filesystem, root = arrow_path(folder)
    entries, offset = bytearray(), len(header)
    with filesystem.open_output_stream(
        f"{root}/{name}", compression=None, buffer_size=1 << 20
    ) as stream:
        stream.write(header)
        for doc_id, n_tokens, frame in frames:
            entries += _INDEX_ENTRY.pack(
                doc_id or 0, doc_id is not None, offset, len(frame), n_tokens
            )
            offset += stream.write(frame)
            if offset + len(entries) >= file_bytes:
                break
        index = np.frombuffer(entries, _INDEX_DTYPE)
        stream.write(entries + _FOOTER.pack(len(index)))
    doc_ids = index["doc_id"][index["has_id"]]
    first_id, last_id = doc_ids[[0, -1]].tolist() if len(doc_ids) else (None, None)
    return first_id, last_id, len(index), int(index["n_tokens"].sum())
