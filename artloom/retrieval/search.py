"""Rerank vector search hits, look up their passages and build the prompt context."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from artloom.operators.skew import prepare_build_side, skew_join
from artloom.sources.tables import materialize

PASSAGE_SEPARATOR = "\n\n"
MAX_BROADCAST_KEYS = 2_000_000


def rerank(hits: DataFrame, keep: int = 3) -> DataFrame:
    """Return the top ``keep`` hits per query with a ``relevance`` score, which may be negative.

    Relevance is just a rescaled distance, so it preserves the rank order and no sort is needed.
    """
    return hits.filter(f"rank <= {keep}").withColumn(
        "relevance", F.expr("1 - distance / sqrt(2)")
    )


def join_passage_texts(
    hits: DataFrame, passages: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join hits to their passages, semi-joining on the distinct hit keys first to avoid shuffling unmatched texts."""
    hits = materialize(hits, "hits")
    hit_keys = prepare_build_side(hits.select(*keys).distinct(), MAX_BROADCAST_KEYS)
    if "cell" in keys:
        # Dynamic partition pruning skips cells without hits only if this side of the join has its own filter.
        hit_keys = hit_keys.filter("cell >= 0")
    return skew_join(passages.join(hit_keys, list(keys), "left_semi"), hits, keys)


def attach_passages(
    queries: DataFrame, hits: DataFrame, passages: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a possibly empty array of ``hits`` to each query, sorted by rank and including each passage's ``text``.

    Texts are joined only at this stage, which keeps them out of the vector search.
    """
    hits_with_text = join_passage_texts(hits, passages.select(*keys, "text"), keys)
    hit = F.struct("rank", *hits_with_text.drop("query_id", "rank").columns)
    hits_by_query = hits_with_text.groupBy("query_id").agg(
        F.sort_array(F.collect_list(hit)).alias("hits")
    )
    return queries.join(hits_by_query, "query_id", "left").withColumn(
        "hits", F.coalesce("hits", F.array())
    )


def context() -> Column:
    """Concatenate the texts of a query's ``hits``, in rank order, into a prompt context."""
    return F.array_join("hits.text", PASSAGE_SEPARATOR)
