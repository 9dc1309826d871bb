"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length."""

import math
import zlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from artloom.llm.arrays import lengths_to_row_indices, spans
from artloom.llm.grouping_ga import Island
from artloom.llm.texts import iter_text_chunks
from artloom.llm.tokenization import make_encoder_loader
from artloom.operators.skew import salt_large_groups
from artloom.operators.tasks import map_batches, ship_library, task_count
from artloom.sources.tables import materialize, ensure_parallelism

_PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)
_POPULATION_SCHEMA = (
    "shard bigint, island int, lengths array<int>, packing array<int>, cost double"
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: str, eos_id: int, capacity: int, with_ids: bool = True
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns one row per piece with ``doc_id``, a zero-based ``piece`` index, ``start`` within the document, ``length``,
    ``ids_crc32`` and, if ``with_ids``, ``token_ids`` as little-endian uint32. A null or empty text produces only the
    EOS token. All rows are processed, including duplicates and those with a null id. Empty input gives empty output.
    Other columns are ignored.
    """
    load_encoder = make_encoder_loader(docs.sparkSession, tokenizer, eos_id)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            token_ids, offsets = load_encoder().encode(chunk["text"])
            piece_counts = -(-np.diff(offsets) // capacity)
            rows = lengths_to_row_indices(piece_counts)
            piece_indices = spans(0, piece_counts)
            piece_starts = offsets[rows] + piece_indices * capacity
            pieces = [
                piece.tobytes()
                for piece in np.split(
                    token_ids.astype("<u4", copy=False), piece_starts[1:]
                )
            ]
            columns = {
                "doc_id": chunk["doc_id"].take(rows),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(piece_starts, append=len(token_ids)),
                "ids_crc32": np.fromiter(map(zlib.crc32, pieces), np.int64),
            }
            yield pa.record_batch(columns | ({"token_ids": pieces} if with_ids else {}))

    texts = ensure_parallelism(
        docs.select(F.col("doc_id").cast("bigint"), "text"), "doc_id"
    )
    return map_batches(
        texts,
        tokenize_batches,
        _PIECE_SCHEMA + (", token_ids binary" if with_ids else ""),
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    shard_pieces: int = 8192,
    islands: int = 3,
    epochs: int = 3,
    children: int = 40,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, using as few sequences as possible.

    Packing uses only the piece lengths. Pieces are hash-partitioned into shards of about ``shard_pieces``, so each
    shard is a representative sample of the corpus. Shards are packed independently by an island-model genetic
    algorithm with ``islands`` populations, each a separate group in a Spark stage. In each of the ``epochs``, an island
    generates ``children`` packings, and the shuffle between epochs migrates its best one to the next island in the
    ring. The initial population is seeded with best-fit decreasing, so the result is never worse than that baseline.
    An island stops early once it reaches the lower bound.

    Offsets are contiguous from 0. The result is independent of the input partitioning, except that duplicate rows may
    swap positions. Empty input gives empty output. Columns not produced by ``tokenize_into_pieces`` are ignored.
    """
    pieces = materialize(
        pieces.select(*_PIECE_COLUMNS, F.monotonically_increasing_id().alias("row")),
        "pieces",
    )
    num_shards = max(1, math.ceil(pieces.count() / shard_pieces))
    sharded = pieces.withColumn(
        "shard", F.pmod(F.xxhash64(*_PIECE_COLUMNS), F.lit(num_shards))
    )
    sharded = salt_large_groups(sharded, ["shard"], ["row"], 2 * shard_pieces)
    pieces_by_shard = sharded.groupBy(F.expr(f"shard + part * {num_shards}L AS shard"))
    pieces_by_shard = materialize(
        pieces_by_shard.agg(
            F.sort_array(F.collect_list(F.struct(*_PIECE_COLUMNS))).alias("pieces")
        ),
        "piece-shards",
    )

    populations = pieces_by_shard.selectExpr(
        "shard",
        f"explode(sequence(0, {islands - 1})) AS island",
        "cast(pieces.length AS array<int>) AS lengths",
        "cast(NULL AS array<int>) AS packing",
        "0D AS cost",
    )
    for epoch in range(epochs):
        populations = _run_epoch(
            populations,
            partial(
                _evolve_island,
                capacity=capacity,
                islands=islands,
                epoch=epoch,
                children=children,
            ),
        )
    best_packings = populations.groupBy("shard").agg(
        F.min(F.struct("cost", "packing")).getField("packing").alias("packing")
    )

    placements = pieces_by_shard.join(best_packings, "shard").select(
        "shard", F.inline(F.arrays_zip("pieces", "packing"))
    )
    placements = placements.selectExpr(
        "pieces.*", "shiftleft(shard, 32) + packing AS sequence_id"
    )
    offset_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("length"), *_PIECE_COLUMNS
    )
    offset_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return placements.withColumn(
        "offset", F.sum("length").over(offset_window) - F.col("length")
    )


def assemble_sequences(pieces: DataFrame, placements: DataFrame) -> DataFrame:
    """Return ``sequence_id``, ``token_ids`` (little-endian uint32), ``doc_ids`` and ``offsets`` for each sequence.

    ``pieces`` must come from ``tokenize_into_pieces`` with token ids included, and ``placements`` from ``pack_pieces``.
    A null or empty text contributes only its EOS token, a long text spans several sequences, and null document ids are
    preserved. Duplicate rows are placed separately. Empty input gives empty output. Other columns are ignored.
    """
    join_key = F.struct(*_PIECE_COLUMNS).alias("key")
    piece_tokens = pieces.select(join_key, "token_ids").dropDuplicates(["key"])
    parts = placements.select(join_key, "sequence_id", "offset", "doc_id").join(
        piece_tokens, "key"
    )
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    return (
        parts.groupBy("sequence_id")
        .agg(sorted_parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.token_ids, X'', (so_far, ids) -> concat(so_far, ids)) AS token_ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _run_epoch(members: DataFrame, evolve: Callable[[pa.Table], pa.Table]) -> DataFrame:
    ship_library(members.sparkSession)
    by_island = members.repartition(task_count(members), "shard", "island").groupBy(
        "shard", "island"
    )
    return by_island.applyInArrow(
        lambda population: evolve(population), _POPULATION_SCHEMA
    )


def _evolve_island(
    members: pa.Table, capacity: int, islands: int, epoch: int, children: int
) -> pa.Table:
    """Evolve one island's population for one epoch.

    Only the first output row stores ``lengths``. The last row is a copy of the best packing, sent to the next island.
    """
    shard = members["shard"][0].as_py()
    island_id = members["island"][0].as_py()
    lengths = members["lengths"].drop_null()[0].values.to_numpy().astype(np.int64)
    packings = [
        packing.values.to_numpy().astype(np.int64)
        for packing in members["packing"].drop_null()
    ]
    island = Island(
        lengths,
        capacity,
        sorted(packings, key=np.ndarray.tobytes),
        [shard, island_id, epoch],
    )
    island.evolve(children)
    costs, packings = zip(*island.population, island.population[0])
    int_list_type = pa.list_(pa.int32())
    return pa.table(
        {
            "shard": [shard] * len(costs),
            "island": pa.array(
                [island_id] * (len(costs) - 1) + [(island_id + 1) % islands], pa.int32()
            ),
            "lengths": pa.array(
                [lengths.astype(np.int32)] + [None] * (len(costs) - 1), int_list_type
            ),
            "packing": pa.array(
                [packing.astype(np.int32) for packing in packings], int_list_type
            ),
            "cost": costs,
        }
    )
