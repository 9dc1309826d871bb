"""A nearest-neighbour join that routes each query only to the cells it needs to search.

Neighbouring cells are packed into *shards*. A query is sent to a shard once, with a bitmask of the cells to probe, and
shards without queries are not read. Both sides of a shard are salted: members into *parts* and queries into *lanes*.
Each (part, lane) pair forms a *tile* of bounded size, which emits only the top ``k`` members per query.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from artloom.operators.cells import Cells, max_batch_rows
from artloom.operators.ranking import top_rows_per_group
from artloom.operators.tasks import (
    append_columns,
    arrow_schema,
    release_memory,
    ship_library,
    task_count,
)
from artloom.operators.vector_block import SearchResult, VectorBlock, to_matrix
from artloom.sources.scratch import checkpoint
from artloom.sources.tables import empty_table

TILE_BYTES = 32 << 20
# A cell this many times larger than average may contain duplicate vectors.
CROWDING_FACTOR = 8

_PROBES_SCHEMA = "visits array<struct<shard: int, probed: binary>>"
_PARTITIONS_PER_TASK = 4
_VISITORS_PER_STEP = 8192


@dataclass(frozen=True)
class Shards:
    """Shard layout: shard ``s`` covers cells ``starts[s]:starts[s + 1]`` and is salted into ``parts[s]`` parts."""

    cells: Cells
    starts: np.ndarray
    parts: np.ndarray

    @classmethod
    def pack(cls, cells: Cells, tile_rows: int) -> "Shards":
        """Pack cells into shards of about half a tile, so only a shard with a large cell needs multiple parts."""
        offsets = np.append(0, np.cumsum(cells.sizes))
        starts = np.concatenate(
            [
                [0],
                1 + np.flatnonzero(np.diff(2 * offsets[:-1] // tile_rows)),
                [len(cells)],
            ]
        )
        return cls(
            cells, starts, np.maximum(1, -(-np.diff(offsets[starts]) // tile_rows))
        )

    @cached_property
    def of_cell(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.parts), dtype=np.int32), np.diff(self.starts)
        )

    def visits(self, probed: np.ndarray) -> pa.Array:
        """Convert a queries x cells mask to a list of probed shards per query, each with a bitmask of its cells."""
        bounds = np.append(0, np.cumsum(-(-np.diff(self.starts) // 8)))
        aligned = np.zeros((len(probed), 8 * bounds[-1]), bool)
        aligned[
            :, (8 * bounds - self.starts)[self.of_cell] + np.arange(len(self.cells))
        ] = probed
        packed = np.packbits(aligned, axis=1)
        shard_mask = np.logical_or.reduceat(packed, bounds[:-1], axis=1)
        offsets = np.append(
            np.add.outer(np.arange(len(probed)) * bounds[-1], bounds[:-1]), packed.size
        ).astype(np.int32)
        bits = pa.Array.from_buffers(
            pa.binary(),
            shard_mask.size,
            [None, pa.py_buffer(offsets), pa.py_buffer(packed)],
        )
        fields = [
            pa.array(np.nonzero(shard_mask)[1], pa.int32()),
            bits.filter(shard_mask.ravel()),
        ]
        list_offsets = np.append(0, shard_mask.sum(axis=1).cumsum()).astype(np.int32)
        return pa.ListArray.from_arrays(
            list_offsets, pa.StructArray.from_arrays(fields, ["shard", "probed"])
        )


class Tile:
    """The members of one part of one shard, held in memory by a task."""

    def __init__(
        self, shards: Shards, shard: int, members: pa.Table, keys: Sequence[str], k: int
    ):
        self.own_cells = slice(*shards.starts[shard : shard + 2])
        self.block = VectorBlock(members, keys, k, self.own_cells.start)
        self.shards = shards
        self._is_whole = shards.parts[shard] == 1

    def search(self, queries: np.ndarray) -> tuple[SearchResult, np.ndarray]:
        """Return the nearest members in this tile and a queries x cells mask of the cells still to be searched.

        Searching a query's closest cell first gives an upper bound on its k-th distance. Cells beyond it are pruned.
        """
        cells = self.shards.cells
        lower_bounds = cells.floors(queries)
        tile_bounds = np.where(
            cells.sizes[self.own_cells] > 0, lower_bounds[:, self.own_cells], np.inf
        )
        closest = tile_bounds <= tile_bounds.min(axis=1, keepdims=True, initial=np.inf)
        found = self.block.search(queries, closest)
        found = self.block.search(
            queries,
            ~closest & (tile_bounds <= np.sqrt(self.block.reach(found))[:, None]),
            found=found,
        )
        unsearched = (lower_bounds <= np.sqrt(self.block.reach(found))[:, None]) & (
            cells.sizes > 0
        )
        unsearched[:, self.own_cells] &= not self._is_whole
        return found, unsearched


class CellJoin:
    """Finds each query's ``k`` nearest ``members``, which must have ``keys``, ``embedding`` and ``cell`` columns.

    Searches return ``query_id`` and one list of ``hits`` per tile searched; the caller merges the lists.
    ``payload_bytes`` is the space that a tile reserves per member for additional columns.
    """

    def __init__(
        self,
        cells: Cells,
        members: DataFrame,
        keys: Sequence[str],
        k: int,
        tile_bytes: int = TILE_BYTES,
        payload_bytes: int = 0,
    ):
        self.keys, self.k = list(keys), k
        self._tile_rows = max(
            tile_bytes // (4 * cells.centres.shape[1] + 32 + payload_bytes), 1
        )
        cells, self._members = self._without_surplus_copies(cells, members)
        self._shards = Shards.pack(cells, self._tile_rows)
        self._shipped = members.sparkSession.sparkContext.broadcast(self._shards)
        self._batch_rows = max_batch_rows(cells.centres)

    def exact(self, queries: DataFrame) -> DataFrame:
        """Run an exact search: bound each query's k-th distance in its home shard, then probe the cells in range."""
        batch_size = self._batch_rows
        hits_schema = self._hits_schema(queries)
        routing_schema = StructType.fromDDL(
            f"home int, home_part int, reach double, {_PROBES_SCHEMA}"
        )
        schema = StructType(
            [*hits_schema, queries.schema["embedding"], *routing_schema]
        ).toNullable()
        names = schema.names
        hit_columns = [*self.keys, "cell"]

        def search_batch(tile: Tile, batch: pa.Table) -> pa.Table:
            found, unsearched = tile.search(to_matrix(batch["embedding"]))
            pending_embeddings = batch["embedding"].take(
                pa.array(np.arange(len(batch)), mask=~unsearched.any(axis=1))
            )
            columns = [
                batch["query_id"],
                tile.block.listed(found, hit_columns),
                pending_embeddings,
                batch["shard"],
            ]
            return pa.table(
                [
                    *columns,
                    batch["part"],
                    tile.block.reach(found),
                    tile.shards.visits(unsearched),
                ],
                names,
            )

        def search_home_tile(tile: Tile, table: pa.Table) -> pa.Table:
            return pa.concat_tables(
                search_batch(tile, table.slice(i, batch_size))
                for i in range(0, len(table), batch_size)
            )

        first_pass = self.at_home(
            queries.select("query_id", "embedding"), search_home_tile, schema
        )
        if self._shards.parts.sum() == 1:
            # With a single part, the first pass already covers the whole index.
            return first_pass.select(hits_schema.names)
        first_pass = checkpoint(first_pass)
        pending = self._in_every_part(first_pass.drop("hits")).filter(
            "shard != home OR part != home_part"
        )
        return first_pass.select(hits_schema.names).union(
            self._visit(pending.drop("home", "home_part"))
        )

    def probe(self, queries: DataFrame, probes: int | Sequence[int]) -> DataFrame:
        """Run a single-pass approximate search of each query's ``probes`` nearest cells per segment."""
        shards_bc, k = self._shipped, self.k

        def route(batch: pa.RecordBatch) -> list[pa.Array]:
            return [
                shards_bc.value.visits(
                    shards_bc.value.cells.nearest(
                        to_matrix(batch["embedding"]), probes, k
                    )
                )
            ]

        routed = checkpoint(
            self._routed(queries.select("query_id", "embedding"), route, _PROBES_SCHEMA)
        )
        return self._visit(
            self._in_every_part(routed).withColumn("reach", F.lit(math.inf))
        )

    def at_home(
        self,
        queries: DataFrame,
        func: Callable[[Tile, pa.Table], pa.Table],
        schema: StructType,
        payload_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Route each full query row to one part of its home shard (that of its nearest cell) and apply ``func``."""
        shards_bc, k = self._shipped, self.k

        def route(batch: pa.RecordBatch) -> list[np.ndarray]:
            return [
                shards_bc.value.of_cell[
                    shards_bc.value.cells.home(to_matrix(batch["embedding"]), k)
                ]
            ]

        if len(self._shards.parts) > 1:
            routed = self._routed(queries, route, "shard int")
        else:
            routed = queries.withColumn("shard", F.lit(0))
        part = F.pmod(F.hash("query_id"), _lookup_by_shard(self._shards.parts))
        return self._in_tiles(
            checkpoint(routed).withColumn("part", part), func, schema, payload_columns
        )

    def _routed(
        self,
        queries: DataFrame,
        route: Callable[[pa.RecordBatch], list],
        output_schema: str,
    ) -> DataFrame:
        """Append routing columns in a separate stage, because queries often come straight from an encoder.

        Two Python operators in one stage need two workers per core, and Spark keeps them all alive, holding memory.
        """
        return append_columns(
            checkpoint(queries), route, output_schema, self._batch_rows
        )

    def _visit(self, routed: DataFrame) -> DataFrame:
        hit_columns = [*self.keys, "cell"]

        def search_batch(tile: Tile, batch: pa.Table) -> pa.Table:
            bits = np.frombuffer(
                b"".join(batch["probed"].to_numpy()), np.uint8
            ).reshape(len(batch), -1)
            probed = np.unpackbits(bits, axis=1).view(bool)
            upper_bounds = batch["reach"].to_numpy()
            found = tile.block.search(
                to_matrix(batch["embedding"]), probed, upper_bounds
            )
            hits = pa.table(
                {
                    "query_id": batch["query_id"],
                    "hits": tile.block.listed(found, hit_columns),
                }
            )
            return hits.filter(np.isfinite(found.distances).any(axis=1))

        def search_in_batches(tile: Tile, table: pa.Table) -> pa.Table:
            offsets = range(0, len(table), _VISITORS_PER_STEP)
            return pa.concat_tables(
                search_batch(tile, table.slice(i, _VISITORS_PER_STEP)) for i in offsets
            )

        return self._in_tiles(routed, search_in_batches, self._hits_schema(routed))

    def _in_every_part(self, routed: DataFrame) -> DataFrame:
        exploded = routed.select(*routed.drop("visits").columns, F.inline("visits"))
        return exploded.withColumn(
            "part",
            F.explode(F.sequence(F.lit(0), _lookup_by_shard(self._shards.parts - 1))),
        )

    def _in_tiles(
        self,
        routed: DataFrame,
        func: Callable[[Tile, pa.Table], pa.Table],
        schema: StructType,
        payload_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Cogroup queries with members by ``shard`` and ``part`` and apply ``func``. ``routed`` is read twice."""
        parts = self._shards.parts
        num_tasks = task_count(routed)
        query_counts = np.zeros(len(parts), np.int64)
        for shard, count in routed.groupBy("shard").count().collect():
            query_counts[shard] = count
        if not query_counts.any():
            return empty_table(routed.sparkSession, schema)
        lanes = -(
            -query_counts
            // (parts * min(self._tile_rows, math.ceil(query_counts.sum() / num_tasks)))
        )
        tile_offsets = np.append(0, np.cumsum(parts * lanes))
        first_tile = _lookup_by_shard(tile_offsets) + F.col("part") * _lookup_by_shard(
            lanes
        )

        salted_queries = routed.withColumn(
            "tile",
            first_tile
            + F.pmod(F.xxhash64("query_id"), _lookup_by_shard(lanes)).cast("int"),
        )
        replicated_members = (
            self._members.withColumn(
                "shard", F.lit(self._shards.of_cell)[F.col("cell")]
            )
            .filter(_lookup_by_shard(lanes) > 0)
            .withColumn("part", F.pmod(F.hash(*self.keys), _lookup_by_shard(parts)))
            .withColumn(
                "tile",
                F.explode(
                    F.sequence(first_tile, first_tile + _lookup_by_shard(lanes) - 1)
                ),
            )
            .select(*self.keys, "embedding", "cell", *payload_columns, "tile")
        )
        shards_bc = self._shipped
        keys = self.keys
        k = self.k
        output_schema = arrow_schema(schema)

        def process_tile(queries: pa.Table, members: pa.Table) -> pa.Table:
            if not len(queries):
                return output_schema.empty_table()
            release_memory()
            result = func(
                Tile(shards_bc.value, queries["shard"][0].as_py(), members, keys, k),
                queries,
            ).cast(output_schema)
            release_memory()
            return result

        ship_library(routed.sparkSession)
        num_partitions = int(min(tile_offsets[-1], _PARTITIONS_PER_TASK * num_tasks))
        sides = (
            df.toDF(*df.columns).repartitionById(num_partitions, "tile")
            for df in (salted_queries, replicated_members)
        )
        return (
            next(sides)
            .groupBy("tile")
            .cogroup(next(sides).groupBy("tile"))
            .applyInArrow(process_tile, schema)
        )

    def _without_surplus_copies(
        self, cells: Cells, members: DataFrame
    ) -> tuple[Cells, DataFrame]:
        """Keep only the first ``k`` duplicates of each vector in skewed cells, since the rest can never win a tie."""
        skewed = cells.sizes > max(
            self._tile_rows,
            CROWDING_FACTOR * cells.sizes.sum() / max(len(cells), 3 * CROWDING_FACTOR),
        )
        if not skewed.any():
            return cells, members
        is_skewed = F.col("cell").isin(np.flatnonzero(skewed).tolist())
        capped = top_rows_per_group(
            members.filter(is_skewed), ["cell", "embedding"], self.keys, self.k, "_copy"
        )
        capped = checkpoint(capped.drop("_copy"))
        sizes = cells.sizes.copy()
        for cell, size in capped.groupBy("cell").count().collect():
            sizes[cell] = size
        return replace(cells, sizes=sizes), members.filter(~is_skewed).unionByName(
            capped
        )

    def _hits_schema(self, queries: DataFrame) -> StructType:
        hit = StructType(
            [
                StructField("distance", DoubleType()),
                *self._members.select(*self.keys, "cell").schema,
            ]
        )
        return StructType(
            [queries.schema["query_id"], StructField("hits", ArrayType(hit))]
        ).toNullable()


def _lookup_by_shard(values: np.ndarray) -> Column:
    return F.lit(values.astype(np.int32))[F.col("shard")]
