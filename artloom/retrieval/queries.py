"""Predefined retrieval queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from artloom import standins
from artloom.operators.neighbours import VectorIndex, find_exact_neighbours
from artloom.retrieval import answering, documents, embedding, history, search
from artloom.sources.scratch import checkpoint, new_scratch_path
from artloom.sources.tables import read_table, ensure_parallelism, write_table

DIMENSIONS = 64


def convert_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert all pages to Markdown with the stub converter, and return the written documents."""
    pages = ensure_parallelism(read_table(spark, sf_dir, "pages"), "page_id")
    converted = documents.convert_documents(pages, standins.title_converter, "html")
    return write_table(converted, new_scratch_path(spark, "documents"), "converted")


def chunk_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each article into ordered chunks of at most 1,500 characters."""
    return documents.chunk_documents(
        ensure_parallelism(
            read_table(spark, sf_dir, "articles").select("doc_id", "text"), "doc_id"
        )
    )


def dedup_chunks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate passages by text, ignoring leading and trailing whitespace and keeping the lowest ``doc_id``."""
    return documents.deduplicate_texts(
        read_table(spark, sf_dir, "documents"), ["doc_id"]
    )


def embed_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embed each document with the stub encoder."""
    texts = ensure_parallelism(read_table(spark, sf_dir, "documents"), "doc_id")
    return embedding.embed_texts(texts, standins.letter_encoder, keep=["doc_id"])


def retrieve_nearest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five exact nearest neighbours of each stored vector, excluding itself."""
    return find_exact_neighbours(
        _read_query_vectors(spark, sf_dir),
        _vectors(spark, sf_dir),
        5,
        exclude_self=True,
    )


def nearest_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five exact nearest neighbours of each document with text, excluding itself, using the stub encoder."""
    vectors = checkpoint(embed_texts(spark, sf_dir).filter("embedding IS NOT NULL"))
    return find_exact_neighbours(
        vectors.withColumnRenamed("doc_id", "query_id"), vectors, 5, exclude_self=True
    )


def approx_nearest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours of each stored vector, excluding itself, with about 90% recall."""
    index = VectorIndex.build(_vectors(spark, sf_dir))
    queries = _read_query_vectors(spark, sf_dir)
    return index.search(
        queries, 5, index.probes_for(queries, 5, exclude_self=True), exclude_self=True
    )


def rerank_context(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a prompt context for each stored vector from the top three of its ten nearest documents."""
    passages = (
        read_table(spark, sf_dir, "documents")
        .filter("text IS NOT NULL")
        .withColumnRenamed("doc_id", "vec_id")
    )
    queries = _read_query_vectors(spark, sf_dir)
    candidates = _vectors(spark, sf_dir).join(passages, "vec_id", "left_semi")
    top_hits = search.rerank(
        find_exact_neighbours(queries, checkpoint(candidates), 10, exclude_self=True),
        keep=3,
    )
    with_hits = search.attach_passages(
        queries.select("query_id"), top_hits, passages, ["vec_id"]
    )
    return with_hits.withColumn("context", search.context()).selectExpr(
        "query_id",
        "hits.vec_id AS hit_ids",
        "get(hits.relevance, 0) AS best_relevance",
        "context",
    )


def chat_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each question with its preceding chat history."""
    return history.build_chat_history(read_table(spark, sf_dir, "conversations"))


def rewrite_queries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each question's rewrite prompt and the search query generated by the stub language model."""
    rewritten = answering.rewrite_queries(
        chat_history(spark, sf_dir), standins.language_model
    )
    return rewritten.select(
        "conv_id", "turn", "question", "prompt", "status", "rewritten_query"
    )


def _vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    return embedding.filter_valid_vectors(
        read_table(spark, sf_dir, "embeddings"), DIMENSIONS
    )


def _read_query_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _vectors(spark, sf_dir).withColumnRenamed("vec_id", "query_id")
