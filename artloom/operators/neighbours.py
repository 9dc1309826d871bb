"""Batch nearest-neighbour search by squared Euclidean distance.

``queries`` has a unique ``query_id`` and an ``embedding``. ``vectors`` has an ``embedding`` and key columns, which
break ties in the order given. Embeddings must be finite and of equal dimension. Results have ``query_id``, a 1-based
``rank``, the key columns and ``distance``. With ``exclude_self``, a query skips the vector with the same id. The cross
join is never materialised: a task compares two blocks of about ``tile_bytes`` and emits only the top ``k`` per query.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artloom.operators.cell_join import TILE_BYTES, CellJoin
from artloom.operators.cells import Cells, max_batch_rows, fit_centroids, assign_cells
from artloom.operators.ranking import top_rows, top_rows_per_group
from artloom.operators.skew import prepare_build_side
from artloom.operators.vector_block import to_matrix
from artloom.sources.scratch import checkpoint

LLOYD_STEPS = 3
CALIBRATION_QUERIES = 400
# Each incremental update grows the query plan for reading the members.
MAX_UPDATES = 8


def find_exact_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_self: bool = False,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return the exact ``k`` nearest vectors for each query, using a single-use index.

    Centroids are sampled from the vectors, because fitting them would cost more passes than it saves.
    """
    return VectorIndex.build(vectors, lloyd_steps=0).nearest(
        queries, k, exclude_self, tile_bytes
    )


@dataclass(frozen=True)
class VectorIndex:
    """An inverted file (IVF) index: ``cells`` and their vectors, with ``keys`` and the ``assign_cells`` columns."""

    cells: Cells
    members: DataFrame
    keys: Sequence[str]
    updates: int = 0

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        keys: Sequence[str] | None = None,
        lloyd_steps: int = LLOYD_STEPS,
        beside: Cells | None = None,
    ) -> "VectorIndex":
        """Index n vectors in about sqrt(n) cells, or fewer for a segment to append to the existing cells ``beside``.

        ``keys`` defaults to all columns except the embedding. Members are a snapshot, unaffected by later changes.
        """
        keys = list(keys or vectors.drop("embedding").columns)
        centroids = fit_centroids(
            vectors.select(*keys, "embedding"), lloyd_steps, beside
        )
        members = checkpoint(assign_cells(vectors, centroids))
        return cls(Cells.measure(centroids, members), members, keys)

    def updated(
        self, vectors: DataFrame, lloyd_steps: int = LLOYD_STEPS
    ) -> "VectorIndex":
        """Return the index incrementally updated to match ``vectors``, a newer snapshot of the same table.

        Only new and changed rows are copied and assigned, forming a new segment, and stale members are filtered out.
        Change detection shuffles only keys and digests. The index is rebuilt after ``MAX_UPDATES`` updates, or if at
        least half of its members are stale.
        """
        if self.updates >= MAX_UPDATES:
            return self.build(vectors, self.keys, lloyd_steps)
        join_keys = [*self.keys, "_digest"]
        existing, incoming = (
            df.withColumn("_digest", F.xxhash64(*vectors.columns))
            for df in (self.members, vectors)
        )
        combined = existing.select(*join_keys, "cell").unionByName(
            incoming.select(join_keys), allowMissingColumns=True
        )
        changes = checkpoint(
            combined.groupBy(join_keys)
            .agg(F.expr("max(cell) cell"), F.expr("count(*) n"))
            .filter("n = 1")
        )
        counts_by_cell = dict(changes.groupBy("cell").count().collect())
        sizes = self.cells.sizes.copy()
        num_inserts = counts_by_cell.pop(None, 0)
        for cell, count in counts_by_cell.items():
            sizes[cell] -= count
        if 2 * sizes.sum() <= self.cells.sizes.sum():
            return self.build(vectors, self.keys, lloyd_steps)

        cells = replace(self.cells, sizes=sizes)
        members = self.members
        if counts_by_cell:
            deletes = prepare_build_side(
                changes.filter("cell IS NOT NULL").select(join_keys)
            )
            members = existing.join(deletes, join_keys, "left_anti").select(
                members.columns
            )
        if num_inserts:
            inserts = incoming.join(
                prepare_build_side(changes.filter("cell IS NULL").select(join_keys)),
                join_keys,
                "left_semi",
            )
            segment = self.build(
                checkpoint(inserts.select(vectors.columns)),
                self.keys,
                lloyd_steps,
                cells,
            )
            members = members.unionByName(
                segment.members.withColumn("cell", F.col("cell") + len(cells))
            )
            cells = cells.followed_by(segment.cells)
        return VectorIndex(cells, members, self.keys, self.updates + 1)

    def join(
        self, k: int, tile_bytes: int = TILE_BYTES, payload_bytes: int = 0
    ) -> CellJoin:
        return CellJoin(
            self.cells, self.members, self.keys, k, tile_bytes, payload_bytes
        )

    def nearest(
        self,
        queries: DataFrame,
        k: int,
        exclude_self: bool = False,
        tile_bytes: int = TILE_BYTES,
    ) -> DataFrame:
        """Return the exact ``k`` nearest vectors for each query, pruning cells that cannot contain any of them.

        Most cells are pruned on clustered vectors. Without cluster structure none are, which costs queries x vectors.
        """
        hits = self.join(k + exclude_self, tile_bytes).exact(queries)
        return merge_top_k_hits(hits, self.keys, k, exclude_self).drop("cell")

    def search(
        self,
        queries: DataFrame,
        k: int,
        probes: int | Sequence[int],
        exclude_self: bool = False,
        tile_bytes: int = TILE_BYTES,
    ) -> DataFrame:
        """Return the approximate ``k`` nearest vectors from each query's ``probes`` nearest cells.

        More cells are probed if those could contain too few vectors.
        """
        hits = self.join(k + exclude_self, tile_bytes).probe(queries, probes)
        return merge_top_k_hits(hits, self.keys, k, exclude_self).drop("cell")

    def recall_by_probes(
        self,
        queries: DataFrame,
        k: int,
        exclude_self: bool = False,
        sample_size: int = CALIBRATION_QUERIES,
    ) -> np.ndarray:
        """Estimate recall@k for each probe count, starting from one cell.

        Recall depends on how clustered the vectors are, so it is measured against an exact search for the
        ``sample_size`` queries whose ids have the smallest hashes.
        """
        sample = checkpoint(
            top_rows(
                queries.select("query_id", "embedding"),
                [F.xxhash64("query_id")],
                sample_size,
            )
        )
        ground_truth = merge_top_k_hits(
            self.join(k + exclude_self).exact(sample), self.keys, k, exclude_self
        )
        ground_truth = ground_truth.select("query_id", "cell").toArrow()
        sample = sample.toArrow()
        embeddings = to_matrix(
            sample["embedding"].take(
                pc.index_in(
                    ground_truth["query_id"], sample["query_id"].combine_chunks()
                )
            )
        )
        cell_ids = ground_truth["cell"].to_numpy()
        batch_size = max_batch_rows(self.cells.centres)
        hits_by_rank = np.zeros(len(self.cells))
        for i in range(0, len(cell_ids), batch_size):
            np.add.at(
                hits_by_rank,
                self.cells.places(
                    embeddings[i : i + batch_size], cell_ids[i : i + batch_size]
                ),
                1,
            )
        return (
            hits_by_rank.cumsum() / len(cell_ids)
            if len(cell_ids)
            else np.ones(len(self.cells))
        )

    def probes_for(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = 0.9,
        exclude_self: bool = False,
    ) -> int:
        """Estimate the number of probes needed to reach ``target_recall`` on similar queries."""
        return 1 + int(
            np.searchsorted(
                self.recall_by_probes(queries, k, exclude_self), target_recall
            )
        )


def merge_top_k_hits(
    hits: DataFrame, keys: Sequence[str], k: int, exclude_self: bool = False
) -> DataFrame:
    """Merge the per-tile hits of a ``CellJoin`` into the top ``k`` per query. Each result includes its ``cell``."""
    exploded = hits.select("query_id", F.inline("hits"))
    candidates = (
        exploded.filter(F.col(keys[0]) != F.col("query_id"))
        if exclude_self
        else exploded
    )
    ranked = top_rows_per_group(candidates, ["query_id"], ["distance", *keys], k)
    return ranked.select("query_id", "rank", *keys, "distance", "cell")
