"""Knowledge base jobs: index articles into a vector collection and answer questions from it."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from artloom.operators.neighbours import merge_top_k_hits
from artloom.operators.tasks import Loader, task_count
from artloom.operators.vector_block import to_matrix
from artloom.retrieval.answering import Assistant, answer_questions
from artloom.retrieval.collection import (
    CHUNK_ID_EXPR,
    CHUNKS_TABLE,
    PASSAGE_KEY,
    PASSAGE_SCHEMA,
    Retriever,
    read_passages,
)
from artloom.retrieval.documents import (
    CHUNK_OVERLAP,
    CHUNK_SIZE,
    Converter,
    chunk_documents,
    convert_documents,
    deduplicate_texts,
)
from artloom.retrieval.embedding import Encoder, embed_texts
from artloom.retrieval.search import join_passage_texts
from artloom.retrieval.search_index import SearchIndex, has_index
from artloom.sources.paths import exists, get_next_partition_number
from artloom.sources.tables import write_table

_STORED_SCHEMA = f"chunk_id string, {PASSAGE_SCHEMA}, text_digest binary, load_no int"


@dataclass(frozen=True)
class Indexer:
    """Configuration for converting, chunking and embedding articles.

    Without a converter, ``text`` is assumed to be Markdown. With one, each article's conversion result is written to
    the ``last_conversion`` table in the collection folder. Setting ``search_index`` also creates the ``SearchIndex``,
    which all subsequent loads update.
    """

    load_encoder: Loader[Encoder]
    load_converter: Loader[Converter] | None = None
    chunk_size: int = CHUNK_SIZE
    chunk_overlap: int = CHUNK_OVERLAP
    drop_repeats: bool = True
    search_index: bool = False


def build_collection(articles: DataFrame, folder: str, indexer: Indexer) -> DataFrame:
    """Index ``articles`` (``doc_id``, ``text``) as load 1, overwriting existing data, and return the collection."""
    passages = _embed_chunks(
        _build_chunks(articles, folder, indexer), indexer, load_no=1
    )
    write_table(passages, folder, CHUNKS_TABLE, ["load_no"], replace=True)
    if indexer.search_index:
        SearchIndex.update(articles.sparkSession, folder, indexer.load_encoder)
    return read_collection(articles.sparkSession, folder)


def extend_collection(
    articles: DataFrame, folder: str, indexer: Indexer, load_no: int | None = None
) -> DataFrame:
    """Append new chunks from ``articles`` to the collection and return it. Existing rows are never modified.

    Chunks are deduplicated against the collection by SHA-256 before embedding, so only its digest column is read.
    Loads are idempotent: rerunning a complete or partial load adds no duplicates.
    """
    spark = articles.sparkSession
    path = f"{folder}/{CHUNKS_TABLE}"
    chunks = _build_chunks(articles, folder, indexer)
    if exists(spark, path):
        chunks = chunks.join(
            read_passages(spark, folder, _STORED_SCHEMA), "text_digest", "left_anti"
        )
    new_passages = _embed_chunks(
        chunks, indexer, load_no or get_next_partition_number(spark, path, "load_no")
    )
    new_passages.write.parquet(path, "append", partitionBy="load_no")
    if indexer.search_index or has_index(spark, folder):
        SearchIndex.update(spark, folder, indexer.load_encoder)
    return read_collection(spark, folder)


def read_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored passages with their ``chunk_id`` and the ``load_no`` in which they were added."""
    return read_passages(spark, folder, _STORED_SCHEMA).drop("text_digest")


def search_collection(
    questions: DataFrame,
    folder: str,
    load_encoder: Loader[Encoder],
    top_k: int = 5,
    recall: float = 0.95,
) -> DataFrame:
    """Return the ``top_k`` approximate nearest passages for each ``text`` from the stored index, targeting ``recall``.

    The other columns of ``questions`` form the query key and are returned with ``rank``, ``chunk_id``, ``text`` and
    ``distance``.
    """
    spark = questions.sparkSession
    query_id = F.struct(*questions.drop("text").columns).alias("query_id")
    queries = embed_texts(
        questions.select(query_id, "text"), load_encoder, keep=["query_id"]
    )
    index = SearchIndex.open(spark, folder)
    join_keys = [*PASSAGE_KEY, "cell"]
    hits = merge_top_k_hits(
        index.vectors.join(top_k).probe(queries, index.probes(recall)),
        PASSAGE_KEY,
        top_k,
    )
    results = join_passage_texts(
        hits, index.vectors.members.select(*join_keys, "text"), join_keys
    )
    return results.selectExpr("query_id.*", "rank", CHUNK_ID_EXPR, "text", "distance")


def look_up(
    spark: SparkSession,
    folder: str,
    load_encoder: Loader[Encoder],
    question: str,
    top_k: int = 5,
    approx_factor: float = 1.25,
) -> DataFrame:
    """Return the ``top_k`` approximate nearest passages for a single question.

    The columns are ``rank``, ``chunk_id``, ``text`` and ``distance``. At each rank, the squared distance is at most
    ``approx_factor`` times that of an exact search. Only the index partitions needed to guarantee this bound are read,
    and nothing is written.
    """
    query = embed_texts(
        spark.range(1, numPartitions=1).select(F.lit(question).alias("text")),
        load_encoder,
    )
    hits, _ = SearchIndex.open(spark, folder).look_up(
        to_matrix(query.toArrow()["embedding"])[0], top_k, approx_factor
    )
    ranked = spark.createDataFrame(
        hits.append_column("rank", pa.array(range(1, len(hits) + 1), pa.int32()))
    )
    return ranked.selectExpr("rank", CHUNK_ID_EXPR, "text", "distance")


def write_answers(
    questions: DataFrame,
    collection_folder: str,
    output_folder: str,
    assistant: Assistant,
    concurrency: int | None = None,
) -> DataFrame:
    """Answer rows of ``question`` and ``history`` from a collection, then write and return the ``answers`` table.

    The search is exact. It uses the cells of the collection's search index, if there is one.
    """
    spark = questions.sparkSession
    if has_index(spark, collection_folder):
        retriever = Retriever.of(
            SearchIndex.open(spark, collection_folder).vectors, assistant.passages
        )
    else:
        retriever = Retriever(
            read_passages(spark, collection_folder), assistant.passages
        )
    return write_table(
        answer_questions(questions, retriever, assistant, concurrency),
        output_folder,
        "answers",
    )


def _build_chunks(articles: DataFrame, folder: str, indexer: Indexer) -> DataFrame:
    texts = articles.select("doc_id", "text")
    if indexer.load_converter:
        converted = convert_documents(texts, indexer.load_converter, "text")
        converted = write_table(converted, folder, "last_conversion", replace=True)
        texts = converted.selectExpr("doc_id", "markdown AS text")
    chunks = chunk_documents(texts, indexer.chunk_size, indexer.chunk_overlap)
    if indexer.drop_repeats:
        chunks = deduplicate_texts(chunks, PASSAGE_KEY)
    return chunks.selectExpr(
        CHUNK_ID_EXPR, *PASSAGE_KEY, "text", "unhex(sha2(text, 256)) AS text_digest"
    )


def _embed_chunks(chunks: DataFrame, indexer: Indexer, load_no: int) -> DataFrame:
    repartitioned = chunks.repartition(task_count(chunks), "chunk_id")
    return embed_texts(repartitioned, indexer.load_encoder).withColumn(
        "load_no", F.lit(load_no)
    )
