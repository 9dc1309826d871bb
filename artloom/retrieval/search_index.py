"""Incremental vector search index stored alongside a collection.

Each load appends a *segment* with its own centroids, and searches cover all segments. The cells therefore track the
data as the collection grows, without reindexing existing passages. Each load also calibrates how many of its cells a
query must probe, so no preparation is needed at query time. The index consists of two Parquet tables:

``members/segment=S/cell=C/ring=R``  passages, partitioned by cell and by distance from the cell centroid
``cells/segment=S``                  one row per cell; writing this partition commits the segment
"""

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from artloom.operators.cells import Cells
from artloom.operators.neighbours import CALIBRATION_QUERIES, VectorIndex
from artloom.operators.tasks import Loader, arrow_schema, task_count
from artloom.operators.vector_block import to_matrix
from artloom.retrieval.collection import (
    CHUNKS_TABLE,
    PASSAGE_KEY,
    PASSAGE_SCHEMA,
    read_passages,
)
from artloom.retrieval.embedding import Encoder, embed_texts
from artloom.sources.paths import exists
from artloom.sources.tables import (
    empty_table,
    read_or_empty,
    run_concurrently,
    write_table,
)

# Stored in a hidden subdirectory of the collection's table, so rebuilding the collection leaves no stale index.
INDEX_PATH = f"{CHUNKS_TABLE}/_index"
# Ring boundaries, as multiples of the cell's mean distance to its centroid. A few outliers can inflate a cell's radius
# until it is a candidate for every query. Isolating them in their own ring means only the outliers have to be read.
RING_BOUNDARIES = (1.15, 1.7)
# Recall calibration settings: the k in recall@k, and an excerpt length close to that of a typical query.
TRIAL_NEIGHBOURS, TRIAL_LENGTH = 10, 40
PASSAGES_PER_FILE = 1 << 16

_CELL_SCHEMA = "cell int, centre array<double>, size bigint, ring_radii array<double>, recall double, load_no int"
_MEMBER_SCHEMA = f"{PASSAGE_SCHEMA}, segment int, cell int, ring int"
_HIT_SCHEMA = "distance double, doc_id bigint, chunk_idx int, text string"
_NO_RING = -1.0


@dataclass(frozen=True)
class SearchIndex:
    """Snapshot of the index at the time it was opened. Each array has one entry per cell.

    Within a segment, the n-th entry of ``recalls`` is the recall measured when probing n cells.
    """

    spark: SparkSession
    folder: str
    cells: Cells
    ring_radii: np.ndarray
    recalls: np.ndarray
    loads: np.ndarray

    @classmethod
    def open(cls, spark: SparkSession, collection_folder: str) -> "SearchIndex":
        """Load the cell metadata. Raise ValueError if the collection has passages but no index."""
        index = cls._read(spark, collection_folder)
        if (
            not len(index.cells)
            and not read_passages(spark, collection_folder).isEmpty()
        ):
            raise ValueError(
                f"The collection in {collection_folder} was loaded without a search index."
            )
        return index

    @classmethod
    def update(
        cls, spark: SparkSession, collection_folder: str, load_encoder: Loader[Encoder]
    ) -> None:
        """Add a segment for each load with unindexed passages. Fully indexed loads only incur a row count."""
        passages = read_passages(
            spark, collection_folder, f"{PASSAGE_SCHEMA}, load_no int"
        )
        index = None
        for load_no, count in sorted(passages.groupBy("load_no").count().collect()):
            index = index or cls._read(spark, collection_folder)
            load_mask = index.loads == load_no
            if index.cells.sizes[load_mask].sum() < count:
                indexed = index.members_of(load_mask[:, None] & index.has_ring)
                new = passages.filter(F.col("load_no") == load_no).join(
                    indexed, [*PASSAGE_KEY, "text"], "left_anti"
                )
                index._add_segment(new.drop("load_no"), load_no, load_encoder)
                index = None

    @cached_property
    def vectors(self) -> VectorIndex:
        """A vector index over all segments, for batch queries. Members include the ``text`` column."""
        segments = [f"segment={segment}" for segment in np.unique(self.cells.segments)]
        return VectorIndex(self.cells, self._read_members(segments), PASSAGE_KEY)

    @property
    def has_ring(self) -> np.ndarray:
        return self.ring_radii != _NO_RING

    def probes(self, recall: float) -> list[int]:
        """Return the number of cells to probe in each segment to reach approximately the given recall."""
        return [
            1 + int(np.searchsorted(self.recalls[cell_range], recall))
            for cell_range in self.cells.runs
        ]

    def members_of(self, ring_mask: np.ndarray) -> DataFrame:
        """Read the passages selected by a cells x rings mask, without listing or opening other partitions."""
        segments = self.cells.segments
        return self._read_members(
            [
                f"segment={segments[c]}/cell={c}/ring={r}"
                for c, r in zip(*np.nonzero(ring_mask))
            ]
        )

    def look_up(
        self, embedding: np.ndarray, k: int, slack: float
    ) -> tuple[pa.Table, np.ndarray]:
        """Return the top ``k`` passages for one vector, nearest first, and a cells x rings mask of the rings scanned.

        Rings are scanned in growing batches, ordered by their distance lower bound. The search stops when no unread
        ring can improve on the last hit by the approximation factor ``slack``. At every rank, the squared ``distance``
        is therefore at most ``slack`` times the exact result's; a slack of 1 gives an exact search.
        """
        if slack < 1:
            raise ValueError(
                "No search is better than exact, so the slack must be at least 1."
            )
        hits = arrow_schema(_HIT_SCHEMA).empty_table()
        unread = self.has_ring
        lower_bounds = np.column_stack(
            [
                replace(self.cells, radii=r).floors(embedding[None])[0]
                for r in self._radii.T
            ]
        )
        sort_keys = ["distance", *PASSAGE_KEY]
        batch_size = sum(self.probes(0.5)) * self.ring_radii.shape[1]
        while k:
            kth_distance = hits["distance"][-1].as_py() if len(hits) == k else np.inf
            candidates = unread & (slack * np.square(lower_bounds) <= kth_distance)
            if not candidates.any():
                break
            selected = candidates & (
                lower_bounds <= np.sort(lower_bounds[candidates])[:batch_size][-1]
            )
            scored = self.members_of(selected).select(
                _squared_distance(embedding), *PASSAGE_KEY, "text"
            )
            hits = pa.concat_tables(
                [hits, scored.orderBy(sort_keys).limit(k).toArrow().cast(hits.schema)]
            )
            hits = hits.sort_by([(name, "ascending") for name in sort_keys]).slice(0, k)
            unread = unread & ~selected
            batch_size = 8 * batch_size
        return hits, self.has_ring & ~unread

    @property
    def _radii(self) -> np.ndarray:
        return np.maximum(self.ring_radii, 0)

    @classmethod
    def _read(cls, spark: SparkSession, collection_folder: str) -> "SearchIndex":
        folder = f"{collection_folder}/{INDEX_PATH}"
        rows = (
            read_or_empty(spark, f"{folder}/cells", f"{_CELL_SCHEMA}, segment int")
            .toArrow()
            .sort_by("cell")
        )
        sizes, segments, recalls, loads = (
            rows[name].to_numpy() for name in ("size", "segment", "recall", "load_no")
        )
        ring_radii = to_matrix(rows["ring_radii"]).reshape(-1, len(RING_BOUNDARIES) + 1)
        cells = Cells(
            to_matrix(rows["centre"]), sizes, ring_radii.max(axis=1), segments
        )
        return cls(spark, folder, cells, ring_radii, recalls, loads)

    def _read_members(self, partitions: list[str]) -> DataFrame:
        if not partitions:
            return empty_table(self.spark, _MEMBER_SCHEMA)
        reader = self.spark.read.schema(_MEMBER_SCHEMA).option(
            "basePath", f"{self.folder}/members"
        )
        return reader.parquet(
            *(f"{self.folder}/members/{partition}" for partition in partitions)
        )

    def _add_segment(
        self, passages: DataFrame, load_no: int, load_encoder: Loader[Encoder]
    ) -> None:
        new_index = VectorIndex.build(passages, PASSAGE_KEY, beside=self.cells)
        cell_offset = len(self.cells)
        segment = f"segment={self.cells.segments.max(initial=0) + 1}"

        def write_members() -> np.ndarray:
            mean_radii = new_index.members.groupBy("cell").agg(
                F.avg("radius").alias("mean")
            )
            ring = sum(
                F.expr(f"int(radius > {boundary} * mean)")
                for boundary in RING_BOUNDARIES
            )
            members = (
                new_index.members.join(F.broadcast(mean_radii), "cell")
                .withColumn("ring", ring)
                .drop("mean")
            )
            members = members.repartition(task_count(members), "cell", _part(new_index))
            renumbered = members.withColumn("cell", F.col("cell") + cell_offset)
            written = write_table(
                renumbered,
                f"{self.folder}/members",
                segment,
                ["cell", "ring"],
                replace=True,
            )
            radii = np.full((len(new_index.cells), len(RING_BOUNDARIES) + 1), _NO_RING)
            for cell_id, ring_id, radius in (
                written.groupBy("cell", "ring").max("radius").collect()
            ):
                radii[cell_id - cell_offset, ring_id] = radius
            return radii

        def measure_recall() -> np.ndarray:
            return new_index.recall_by_probes(
                _build_calibration_queries(new_index.members, load_encoder),
                TRIAL_NEIGHBOURS,
            )

        ring_radii, recalls = run_concurrently(
            self.spark, write_members, measure_recall
        )
        cell_ids = np.arange(cell_offset, cell_offset + len(recalls))
        loads = np.full(len(recalls), load_no)
        columns = [
            cell_ids,
            list(new_index.cells.centres),
            new_index.cells.sizes,
            list(ring_radii),
            recalls,
            loads,
        ]
        cells = self.spark.createDataFrame(
            pa.table(columns, schema=arrow_schema(_CELL_SCHEMA))
        )
        write_table(cells.coalesce(1), f"{self.folder}/cells", segment, replace=True)


def has_index(spark: SparkSession, collection_folder: str) -> bool:
    return exists(spark, f"{collection_folder}/{INDEX_PATH}")


def _part(index: VectorIndex) -> Column:
    """Return a salt that splits large cells into files of about ``PASSAGES_PER_FILE`` rows, written in parallel."""
    return F.pmod(
        F.hash(*PASSAGE_KEY),
        F.lit(1 + index.cells.sizes // PASSAGES_PER_FILE)[F.col("cell")],
    )


def _build_calibration_queries(
    passages: DataFrame, load_encoder: Loader[Encoder]
) -> DataFrame:
    """Embed sampled excerpts. Short texts are farther from their neighbours than full passages and need more probes."""
    hashed = passages.select(F.xxhash64(*PASSAGE_KEY, "text").alias("query_id"), "text")
    start = f"1 + int(pmod(query_id, greatest(length(text) - {TRIAL_LENGTH}, 1)))"
    excerpts = hashed.orderBy("query_id").limit(CALIBRATION_QUERIES)
    excerpts = excerpts.selectExpr(
        "query_id", f"substring(text, {start}, {TRIAL_LENGTH}) AS text"
    )
    return embed_texts(excerpts, load_encoder, keep=["query_id"])


def _squared_distance(embedding: np.ndarray) -> Column:
    squared_diffs = F.zip_with(
        "embedding", F.lit(embedding.astype(float)), lambda x, y: F.pow(x - y, 2)
    )
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x).alias(
        "distance"
    )
