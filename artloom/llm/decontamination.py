"""Benchmark contamination detection in a single pass, without shuffling the corpus."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artloom.llm.arrays import (
    to_binary_array,
    count_unique,
    to_list_array,
    lengths_to_offsets,
    sum_rows,
    runs,
    spans,
)
from artloom.llm.store import (
    create_folder,
    get_cached_arrays,
    part,
    add_key_prefix,
    write_arrays,
)
from artloom.llm.texts import ALPHANUMERIC, Words, map_text_column
from artloom.llm.wu_manber import PatternTable
from artloom.operators.tasks import ship_library
from artloom.sources.scratch import new_scratch_path

_CONTAMINATION_SCHEMA = "n_words bigint, n_hit bigint, item_ids array<string>, hit_spans array<struct<start: bigint, end: bigint>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    max_words_per_hit: int = 20,
    keep: Sequence[str] = ("doc_id",),
    table_bytes: int = 4 << 20,
) -> DataFrame:
    """Return each row's ``keep`` columns, ``n_words``, ``n_hit``, ``item_ids``, ``hit_spans`` and ``contaminated``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The patterns are the word
    n-grams of each benchmark ``text``, or the whole item if it has fewer than ``ngram_size`` words. A document word is
    a hit if it is part of a pattern match. ``hit_spans`` holds the runs of hits as zero-based, end-exclusive ranges,
    and ``item_ids`` holds the matched item IDs, sorted as strings. A document is ``contaminated`` if it has a hit and
    at least 1/``max_words_per_hit`` of its words are hits.

    Each task compiles about ``table_bytes`` of benchmark text into a file in the shared directory. Search workers cache
    files up to a fixed budget and memory-map the rest one at a time, so memory is bounded for any benchmark size.

    Null or blank documents and items have no words. Texts are never truncated. Items with the same ID count as one;
    items with a null ID produce hits but are omitted from ``item_ids``. Every document row produces a result, and an
    empty benchmark produces no hits. Other columns are ignored; result columns replace ``keep`` columns of the same name.
    """
    folder = create_folder(
        docs.sparkSession, new_scratch_path(docs.sparkSession, "benchmark-patterns")
    )
    pattern_files = _compile_patterns(
        benchmark.select(F.col("item_id").cast("string"), "text"),
        folder,
        ngram_size,
        table_bytes,
    )

    def search_batch(texts: pa.Array) -> list:
        words = Words.of(texts, ALPHANUMERIC)
        is_hit = np.zeros(len(words), bool)
        ids_by_row = [set() for _ in range(len(texts))]
        for filename in pattern_files:
            for hit_indices, rows, item_ids in _find_matches(
                get_cached_arrays(folder, filename), words
            ):
                is_hit[hit_indices] = True
                for row, item_id in zip(rows, item_ids):
                    ids_by_row[row].add(item_id)
        sorted_ids = pa.array(
            [sorted(matched_ids) for matched_ids in ids_by_row], pa.list_(pa.string())
        )
        return [
            words.counts,
            sum_rows(is_hit, words.offsets),
            sorted_ids,
            _build_hit_spans(is_hit, words.offsets),
        ]

    results = map_text_column(docs, search_batch, _CONTAMINATION_SCHEMA, keep)
    return results.withColumn(
        "contaminated",
        (F.col("n_hit") > 0) & (F.col("n_hit") * max_words_per_hit >= F.col("n_words")),
    )


def _compile_patterns(
    items: DataFrame, folder: str, ngram_size: int, table_bytes: int
) -> list[str]:
    def write_shard(key: tuple, shard: pa.Table) -> pa.Table:
        filename = f"patterns-{key[0].as_py():06d}.arrow"
        words = Words.of(shard["text"].combine_chunks(), ALPHANUMERIC)
        ids = [(item_id or "").encode() for item_id in shard["item_id"].to_pylist()]
        pattern_lengths = np.minimum(words.counts, ngram_size)
        arrays = add_key_prefix("words", vars(words)) | {
            "ids": np.frombuffer(b"".join(ids), np.uint8),
            "id_offsets": lengths_to_offsets([len(item_id) for item_id in ids]),
            "has_id": shard["item_id"].is_valid().to_numpy().view(np.uint8),
            "lengths": count_unique(pattern_lengths[pattern_lengths > 0])[0],
        }
        for length in arrays["lengths"].tolist():
            starts = spans(
                words.offsets[:-1],
                (words.counts - length + 1) * (pattern_lengths == length),
            )
            arrays |= add_key_prefix(
                str(length), vars(PatternTable.build(words, starts, length))
            )
        write_arrays(folder, filename, arrays)
        return pa.table({"name": [filename]})

    ship_library(items.sparkSession)
    n_shards = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / table_bytes
    )
    sharded_items = (
        items.filter("text != ''")
        .distinct()
        .selectExpr("*", f"pmod(xxhash64(item_id, text), {n_shards}) AS file")
    )
    return sorted(
        row.name
        for row in sharded_items.groupBy("file")
        .applyInArrow(write_shard, "name string")
        .collect()
    )


def _find_matches(
    arrays: dict[str, np.ndarray], words: Words
) -> Iterator[tuple[np.ndarray, list[int], list[bytes]]]:
    """Yield batches of matches for one pattern file: hit word indices, plus parallel lists of rows and item IDs."""
    patterns = Words(**part("words", arrays))
    ids = to_binary_array(arrays["ids"], arrays["id_offsets"])
    for length in arrays["lengths"].tolist():
        table = PatternTable(**part(str(length), arrays))
        for starts, pattern_indices in table.search(patterns, length, words):
            rows, pattern_indices = _deduplicate_pairs(
                np.searchsorted(words.offsets, starts, side="right") - 1,
                pattern_indices,
            )
            source_counts = (
                table.source_offsets[pattern_indices + 1]
                - table.source_offsets[pattern_indices]
            )
            item_indices = table.sources[
                spans(table.source_offsets[pattern_indices], source_counts)
            ]
            rows, item_indices = _deduplicate_pairs(
                np.repeat(rows, source_counts), item_indices
            )
            has_id = arrays["has_id"][item_indices] > 0
            yield starts[:, None] + np.arange(length), rows[has_id].tolist(), ids.take(
                item_indices[has_id]
            ).to_pylist()


def _deduplicate_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs, _ = count_unique(first << 32 | second)
    return pairs >> 32, pairs & 0xFFFFFFFF


def _build_hit_spans(is_hit: np.ndarray, offsets: np.ndarray) -> pa.Array:
    hit_indices = np.flatnonzero(is_hit)
    rows = np.searchsorted(offsets, hit_indices, side="right") - 1
    run_starts, lengths = runs(hit_indices - np.arange(len(hit_indices)) + rows)
    starts = (hit_indices - offsets[rows])[run_starts]
    hit_spans = pa.StructArray.from_arrays([starts, starts + lengths], ["start", "end"])
    return to_list_array(
        hit_spans, np.searchsorted(rows[run_starts], np.arange(len(offsets)))
    )
