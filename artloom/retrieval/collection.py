"""The persisted vector collection: a Parquet table of passages and their embeddings under ``{folder}/chunks``."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from artloom.operators.cell_join import TILE_BYTES, CellJoin
from artloom.operators.cells import Cells
from artloom.operators.neighbours import VectorIndex, merge_top_k_hits
from artloom.retrieval.search import attach_passages
from artloom.sources.paths import exists

CHUNKS_TABLE = "chunks"
# Marks a versioned collection, in which a row can reference a document that it supersedes.
VERSIONED_MARKER = f"{CHUNKS_TABLE}.versioned"
PASSAGE_KEY = ("doc_id", "chunk_idx")
PASSAGE_SCHEMA = "doc_id bigint, chunk_idx int, text string, embedding array<float>"
CHUNK_ID_EXPR = "concat(doc_id, ':', chunk_idx) AS chunk_id"


def read_passages(
    spark: SparkSession, folder: str, schema: str = PASSAGE_SCHEMA
) -> DataFrame:
    """Read the current passages of a collection written by either batch loads or the upload stream."""
    chunks = spark.read.schema(f"{schema}, replaces bigint").parquet(
        f"{folder}/{CHUNKS_TABLE}"
    )
    if exists(spark, f"{folder}/{VERSIONED_MARKER}"):
        chunks = exclude_superseded(chunks).filter("chunk_idx IS NOT NULL")
    return chunks.select(StructType.fromDDL(schema).names)


def exclude_superseded(chunks: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` appears in the ``replaces`` column of any row."""
    superseded_ids = chunks.selectExpr("replaces AS doc_id").dropna()
    return chunks.join(superseded_ids, "doc_id", "left_anti").select(chunks.columns)


@dataclass(frozen=True)
class Retriever:
    """Exact search for the ``count`` nearest passages of each query. Ties are broken in favour of the earlier chunk.

    If ``cells`` is not provided, the passages are indexed into cells on the first search.
    """

    passages: DataFrame
    count: int
    tile_bytes: int = TILE_BYTES
    cells: Cells | None = None

    @classmethod
    def of(
        cls, index: VectorIndex, count: int, tile_bytes: int = TILE_BYTES
    ) -> "Retriever":
        """Create a retriever from an index whose members include a ``text`` column."""
        return cls(index.members, count, tile_bytes, index.cells)

    def with_passages(self, queries: DataFrame, embeddings: DataFrame) -> DataFrame:
        """Add the ``hits`` with their texts to ``queries``, given the ``embedding`` of each ``query_id``."""
        hits = merge_top_k_hits(self._join.exact(embeddings), PASSAGE_KEY, self.count)
        return attach_passages(
            queries,
            hits,
            self.passages,
            [*PASSAGE_KEY, *([] if self.cells is None else ["cell"])],
        )

    @cached_property
    def _join(self) -> CellJoin:
        if self.cells is not None:
            return CellJoin(
                self.cells, self.passages, PASSAGE_KEY, self.count, self.tile_bytes
            )
        index = VectorIndex.build(
            self.passages.select(*PASSAGE_KEY, "embedding"), lloyd_steps=0
        )
        return index.join(self.count, self.tile_bytes)
