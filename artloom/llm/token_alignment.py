"""Align two tokenizations of each text to transfer labels, losses or logits between vocabularies.

A *shared boundary* is a byte offset where both an A token and a B token end. The tokens between two adjacent shared
boundaries form a *group*: the shortest A and B sequences that decode to the same bytes. The two tokens that end at a
shared boundary form a *link*.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from artloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    sum_rows,
)
from artloom.llm.texts import map_text_column
from artloom.llm.token_pairs import TokenizerPair, TokenBatch
from artloom.operators.tasks import map_batches

CHUNK_BYTES = 1 << 18

_ALIGNMENT_SCHEMA = (
    "n_a bigint, n_b bigint, n_groups bigint, groups string, links array<bigint>"
)
_AGREEMENT_SCHEMA = "n_links bigint, n_best bigint, count_sum bigint"
# Separator after an id in serialized groups: within a side, after side A, after side B, and at the end of the string.
_SEPARATORS = (",", "|", ";", "")


def align_tokens(
    docs: DataFrame, tokenizers: TokenizerPair, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Align the two tokenizations of each text without a shuffle.

    Returns the ``keep`` columns plus ``n_a``, ``n_b``, ``n_groups``, ``groups`` and ``links``. ``groups`` lists the ids
    in order as ``a1,a2|b1;a3|b2,b3`` (see ``parse_groups``). ``links`` has one integer per group, with the A id in the
    high 32 bits and the B id in the low 32 bits. Special token strings are treated as plain text.

    Texts that are null, empty or do not round-trip byte for byte through both tokenizers get zero counts and empty
    values. Texts are never truncated. Each input row produces one output row, including duplicates and null ids, and
    empty input gives empty output. Other columns are ignored; an output column replaces a ``keep`` column of the same
    name.
    """
    broadcast_tokenizers = docs.sparkSession.sparkContext.broadcast(tokenizers)

    def align_batch(texts: pa.Array) -> list:
        encoder = broadcast_tokenizers.value.encoder
        a, b = encoder.encode(texts)
        last_a, last_b = find_shared_boundaries(a, b)
        offsets = np.searchsorted(last_a, a.offsets)
        links = to_list_array(
            a.ids[last_a].astype(np.int64) << 32 | b.ids[last_b], offsets
        )
        groups = _serialize_groups(
            a, b, last_a, last_b, max(len(encoder.bytes_a), len(encoder.bytes_b))
        )
        return [np.diff(a.offsets), np.diff(b.offsets), np.diff(offsets), groups, links]

    return map_text_column(docs, align_batch, _ALIGNMENT_SCHEMA, keep, CHUNK_BYTES)


def parse_groups(groups: Column | str = "groups") -> Column:
    """Parse serialized groups into an array of structs with token id arrays ``a`` and ``b``."""

    def parse_group(group: Column) -> Column:
        sides = (
            F.split(F.substring_index(group, "|", end), ",").cast("array<int>")
            for end in (1, -1)
        )
        return F.struct(*(ids.alias(name) for ids, name in zip(sides, "ab")))

    return F.transform(F.array_remove(F.split(groups, ";"), ""), parse_group)


def count_links(aligned: DataFrame) -> DataFrame:
    """Build a token translation table with ``id_a``, ``id_b``, their link count ``n`` and ``is_best``.

    ``is_best`` flags the most frequent pair for each ``id_b``, including ties. Counts are partially aggregated in each
    task before the shuffle.
    """
    counts = (
        aligned.select(F.explode("links").alias("link"))
        .groupBy("link")
        .agg(F.count("*").alias("n"))
    )
    pairs = counts.selectExpr(
        "int(link >> 32) AS id_a", "int(link & 4294967295) AS id_b", "n"
    )
    return pairs.withColumn(
        "is_best", F.col("n") == F.max("n").over(Window.partitionBy("id_b"))
    )


def compute_link_agreement(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Measure how well each row's links agree with the translation table from ``count_links``.

    Replaces ``links`` with ``n_links``, ``n_best`` (the number flagged ``is_best``) and ``count_sum`` (the sum of all
    their counts). A low fraction of best links indicates a text that the table translates poorly. Links missing from
    the table count as 0.

    The table is safe to broadcast because the vocabularies bound its size: when two tokens end at the same offset, one
    is a suffix of the other, so the number of pairs cannot exceed the total bytes in the vocabularies.
    """
    table = counts.selectExpr(
        "bigint(id_a) << 32 | id_b AS link", "bigint(is_best) AS is_best", "n"
    ).toArrow()
    metrics = [np.append(table[name].to_numpy(), 0) for name in ("is_best", "n")]
    broadcast_lookup = aligned.sparkSession.sparkContext.broadcast(
        (pd.Index(table["link"].to_numpy()), metrics)
    )
    output_schema = StructType.fromDDL(_AGREEMENT_SCHEMA)
    aligned = aligned.drop(*output_schema.names)
    schema = StructType(aligned.drop("links").schema.fields + output_schema.fields)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        link_index, metric_columns = broadcast_lookup.value
        for batch in batches:
            n_links = (
                batch["links"].value_lengths().fill_null(0).to_numpy().astype(np.int64)
            )
            indices = link_index.get_indexer(batch["links"].flatten().to_numpy())
            sums = [
                sum_rows(column[indices], lengths_to_offsets(n_links))
                for column in metric_columns
            ]
            yield pa.record_batch(
                [*batch.drop_columns("links").columns, n_links, *sums],
                names=schema.names,
            )

    return map_batches(aligned, process_partition, schema)


def find_shared_boundaries(
    a: TokenBatch, b: TokenBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the last A token and last B token of each group, using divide and conquer.

    Each interval covers the A tokens between two known shared boundaries, initially a whole text. Intervals are
    repeatedly split at the shared boundary nearest their midpoint; an interval with none is a group. All intervals at
    the same depth are split in one vectorized step to avoid per-token Python overhead.
    """
    has_tokens = np.diff(a.offsets) > 0
    first = a.offsets[:-1][has_tokens]
    last = a.offsets[1:][has_tokens] - 1
    a_to_b = np.full(len(a.ids), -1)
    a_to_b[last] = b.offsets[1:][has_tokens] - 1
    while len(splittable := np.flatnonzero(first < last)):
        first, last = first[splittable], last[splittable]
        idx_a, idx_b = _find_central_boundaries(a.ends, b.ends, first, last - 1)
        found = np.flatnonzero(idx_a >= 0)
        idx_a = idx_a[found]
        a_to_b[idx_a] = idx_b[found]
        first = np.column_stack([first[found], idx_a + 1]).ravel()
        last = np.column_stack([idx_a, last[found]]).ravel()
    last_a = np.flatnonzero(a_to_b >= 0)
    return last_a, a_to_b[last_a]


def _find_central_boundaries(
    ends_a: np.ndarray, ends_b: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple:
    """Find the shared boundary nearest the midpoint of each range of A tokens from ``low`` to ``high``.

    Returns the A and B token indices; the A index is -1 if there is no shared boundary. Binary-searches ``ends_b`` for
    the middle token first, then for windows on either side that double in width.
    """
    mid = (low + high) >> 1
    idx_b = np.searchsorted(ends_b, ends_a[mid])
    idx_a = np.where(ends_b[idx_b] == ends_a[mid], mid, -1)
    pending, radius = np.flatnonzero(idx_a < 0), 1
    while len(
        pending := pending[
            (idx_a[pending] < 0) & (mid[pending] + radius <= high[pending])
        ]
    ):
        deltas = np.outer(np.arange(radius, 2 * radius), [1, -1]).ravel()
        probes_a = np.clip(
            mid[pending, None] + deltas, low[pending, None], high[pending, None]
        )
        probes_b = np.searchsorted(ends_b, ends_a[probes_a])
        is_shared = ends_b[probes_b] == ends_a[probes_a]
        nearest = np.arange(len(pending)), is_shared.argmax(axis=1)
        idx_a[pending], idx_b[pending] = (
            np.where(is_shared[nearest], probes_a[nearest], -1),
            probes_b[nearest],
        )
        radius *= 2
    return idx_a, idx_b


def _serialize_groups(
    a: TokenBatch, b: TokenBatch, last_a: np.ndarray, last_b: np.ndarray, id_count: int
) -> pa.Array:
    """Serialize each text's groups with a single ``take`` from a lookup table of id-plus-separator strings."""
    sizes = np.column_stack(
        [np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)]
    ).ravel()
    is_b_token = np.repeat(np.tile([False, True], len(last_a)), sizes)
    side_ends = np.cumsum(sizes) - 1
    indices = np.empty(len(is_b_token), np.int32)
    offsets = a.offsets + b.offsets
    indices[~is_b_token], indices[is_b_token] = a.ids, b.ids
    indices *= len(_SEPARATORS)
    indices[side_ends[0::2]] += 1
    indices[side_ends[1::2]] += 2
    indices[offsets[1:][np.diff(offsets) > 0] - 1] += 1
    _, byte_offsets, data = _build_id_string_table(id_count).take(indices).buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int32, len(indices) + 1)
    return to_binary_array(np.frombuffer(data, np.uint8), byte_offsets[offsets]).view(
        pa.string()
    )


@lru_cache(1)
def _build_id_string_table(id_count: int) -> pa.Array:
    return pa.array(
        [
            f"{token_id}{separator}"
            for token_id in range(id_count)
            for separator in _SEPARATORS
        ]
    )
