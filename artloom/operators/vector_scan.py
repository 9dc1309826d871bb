"""Exact nearest-neighbour search that sends a small query set to every task to avoid shuffling the vectors."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from artloom.operators.tasks import map_batches
from artloom.operators.vector_block import VectorBlock, to_matrix


def scan_neighbours(
    queries: pa.Table, members: DataFrame, keys: Sequence[str], k: int
) -> DataFrame:
    """Find each query's ``k`` nearest ``members`` per partition in a single stage; the caller merges the results.

    ``queries`` has a bigint ``query_id`` and an ``embedding``, and is sent to every task, so it must be of bounded
    size. Hits have ``query_id``, ``distance`` and all member columns except ``embedding``. Ties are broken by
    ascending ``keys``.
    """
    query_ids = queries["query_id"].to_numpy()
    query_vectors = to_matrix(queries["embedding"])
    member_fields = [field for field in members.schema if field.name != "embedding"]
    member_cols = [field.name for field in member_fields]
    sort_keys = [(name, "ascending") for name in ("_query", "distance", *keys)]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = []
        bounds = np.full(len(query_ids), np.inf)
        for batch in filter(len, batches):
            indexed = pa.table(batch.select([*keys, "embedding"])).append_column(
                "_row", [np.arange(len(batch))]
            )
            block = VectorBlock(indexed, keys, k)
            result = block.search(query_vectors, reach=bounds)
            is_hit = np.isfinite(result.distances)
            hits = pa.table(
                batch.select(member_cols).take(
                    block.members["_row"].to_numpy()[result.rows[is_hit]]
                )
            )
            hits = hits.append_column("distance", [result.distances[is_hit]])
            hits = pa.concat_tables(
                [*top_k, hits.append_column("_query", [np.nonzero(is_hit)[0]])]
            ).sort_by(sort_keys)
            query_idx = hits["_query"].to_numpy()
            ranks = (
                1 + np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
            )
            bounds[query_idx[ranks == k]] = hits["distance"].to_numpy()[ranks == k]
            top_k = [hits.filter(ranks <= k)]
        for hits in top_k:
            yield from hits.append_column(
                "query_id", [query_ids[hits["_query"].to_numpy()]]
            ).drop("_query").to_batches()

    return map_batches(
        members,
        search_partition,
        StructType(member_fields).add("distance", "double").add("query_id", "long"),
    )
