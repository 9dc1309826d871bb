"""Near-duplicate embedding detection using multi-probe search on an inverted multi-index, with exact verification."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artloom.llm.arrays import count_unique, lengths_to_row_indices, spans
from artloom.llm.gathering import sample_by_hash
from artloom.llm.links import (
    LINK_SUMMARY_SCHEMA,
    assign_node_ids,
    resolve_links,
    summarize_links,
)
from artloom.llm.multi_index import MultiIndex
from artloom.operators.skew import salted_cogroup, skew_join
from artloom.operators.tasks import append_columns, slice_batches, map_batches
from artloom.sources.tables import materialize

ROWS_PER_CELL = 32
ROWS_PER_BLOCK = 1024

_IS_LINKABLE_EXPR = """coalesce(vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> coalesce(abs(x) < double('inf'), false)), false)"""
_DIGEST_COLUMNS = ["digest_a", "digest_b"]


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    target_recall: float = 0.99,
    sample_rows: int = 32_768,
    recall_queries: int = 1024,
    tile_rows: int = 1024,
) -> DataFrame:
    """Find near-duplicate embeddings and group them into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``measured_recall`` for every input row. Two rows
    are linked if they have the same ``label``, the index yields them as a candidate pair, and the double-precision
    cosine similarity of their ``embedding`` is at least ``threshold``. ``component_id`` is the smallest id in the
    connected component, and the row with that id is marked ``kept``.

    The codebooks are fitted on ``sample_rows`` vectors and scale with the largest label's size to keep cells small;
    every vector is indexed. ``recall_queries`` sampled vectors are compared with all vectors by brute force. The probe
    count is then calibrated to reach ``target_recall`` on both those ground-truth links and synthetic neighbors
    exactly at the threshold. ``measured_recall`` is the fraction of ground-truth links found within that probe count,
    or null if there are none. It underestimates the actual recall, because either endpoint can find a link. Identical
    vectors are searched once, and oversized cells are compared in ``tile_rows`` by ``tile_rows`` tiles.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros, or contains a null or
    non-finite value. A row with a null id has a null component and is kept. Vectors of different dimensions never
    link. Repeated rows count as duplicates, and different vectors with the same id are evaluated independently. Empty
    input returns no rows. Other columns are ignored.
    """
    hashed = vectors.select(
        F.col("vec_id").cast("bigint"),
        "label",
        "embedding",
        *(
            F.xxhash64(F.lit(name), "label", "embedding").alias(name)
            for name in _DIGEST_COLUMNS
        ),
    )
    unlinkable = hashed.filter(f"NOT {_IS_LINKABLE_EXPR}").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    unique_vectors = hashed.filter(_IS_LINKABLE_EXPR).groupBy(
        *_DIGEST_COLUMNS, "label", "embedding"
    )
    unique_vectors = unique_vectors.agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies")
    )
    unique_vectors = assign_node_ids(
        unique_vectors.withColumn("width", F.size("embedding")), "vector-classes"
    )

    results, recall = unlinkable, None
    max_label_size = (
        unique_vectors.groupBy("label").count().agg(F.max("count")).first()[0]
    )
    if max_label_size:
        corpus = unique_vectors.select(
            "first", "embedding", F.xxhash64("label", "width").alias("space"), "node"
        )
        sample = (
            sample_by_hash(corpus, ["first"], sample_rows)
            .toArrow()
            .combine_chunks()
            .to_batches()[0]
        )
        dim = math.ceil(np.median(sample["embedding"].value_lengths()) / 2) * 2
        points = _normalize_embeddings(sample["embedding"], dim)
        index = MultiIndex.fit(
            points, math.ceil(math.sqrt(max_label_size / ROWS_PER_CELL))
        )
        num_probes, recall = _calibrate_probe_count(
            index, sample.slice(0, recall_queries), corpus, threshold, target_recall
        )

        summaries = _search_neighbors(
            unique_vectors.drop(*_DIGEST_COLUMNS, "first"),
            index,
            num_probes,
            threshold,
            tile_rows,
        )
        components = resolve_links(
            unique_vectors.select(*_DIGEST_COLUMNS, "node", "copies", "first"),
            summaries,
        )
        components = components.withColumnRenamed("leader", "component_id")
        results = (
            skew_join(hashed.filter(_IS_LINKABLE_EXPR), components, _DIGEST_COLUMNS)
            .select(*unlinkable.columns)
            .union(unlinkable)
        )
    return results.withColumns(
        {
            "kept": F.expr("vec_id <=> component_id"),
            "measured_recall": F.lit(recall).cast("double"),
        }
    )


def _normalize_embeddings(embeddings: pa.Array, dim: int) -> np.ndarray:
    """L2-normalize the vectors in double precision, then truncate or zero-pad them to ``dim`` dimensions."""
    lengths = embeddings.value_lengths().to_numpy()
    values = embeddings.flatten().to_numpy().astype(np.float64)
    rows = lengths_to_row_indices(lengths)
    columns = spans(0, lengths)
    values /= np.sqrt(np.bincount(rows, values**2))[rows]
    matrix = np.zeros((len(lengths), dim))
    in_bounds = columns < dim
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix


def _calibrate_probe_count(
    index: MultiIndex,
    queries: pa.RecordBatch,
    vectors: DataFrame,
    threshold: float,
    target_recall: float,
) -> tuple[int, float | None]:
    """Return the number of cells to probe and the resulting recall on the ground-truth links of ``queries``."""
    points = _normalize_embeddings(queries["embedding"], index.width)
    orthogonal = np.random.default_rng(0).standard_normal(points.shape)
    orthogonal -= points * (orthogonal * points).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    synthetic_cells = index.traverse(
        threshold * points + math.sqrt(1 - threshold**2) * orthogonal, 1
    )
    required_probes = np.concatenate(
        [
            index.visits_to_reach(point, cell)
            for point, cell in zip(points, synthetic_cells)
        ]
    )
    num_probes = int(np.quantile(required_probes, target_recall, method="inverted_cdf"))

    true_links = _count_true_links_by_probes(index, queries, vectors, threshold)
    if not len(true_links):
        return num_probes, None
    required_probes = true_links["visits"].to_numpy()
    link_counts = true_links["links"].to_numpy()
    num_probes = max(
        num_probes,
        int(
            np.quantile(
                required_probes,
                target_recall,
                weights=link_counts,
                method="inverted_cdf",
            )
        ),
    )
    return num_probes, float(
        link_counts[required_probes <= num_probes].sum() / link_counts.sum()
    )


def _count_true_links_by_probes(
    index: MultiIndex, queries: pa.RecordBatch, vectors: DataFrame, threshold: float
) -> pa.Table:
    """Compare ``queries`` with all ``vectors`` and count the ``links`` by required probe count (``visits``)."""
    broadcast_inputs = vectors.sparkSession.sparkContext.broadcast(
        (index, pa.concat_batches([queries]))
    )

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_index, query_batch = broadcast_inputs.value
        dim = int(query_batch["embedding"].value_lengths().to_numpy().max())
        full_queries = _normalize_embeddings(query_batch["embedding"], dim)
        index_queries = _normalize_embeddings(
            query_batch["embedding"], local_index.width
        )
        for block in slice_batches(batches, ROWS_PER_BLOCK):
            linked = (
                full_queries @ _normalize_embeddings(block["embedding"], dim).T
                >= threshold
            )
            linked &= (
                query_batch["space"].to_numpy()[:, None] == block["space"].to_numpy()
            )
            linked &= (
                query_batch["node"].to_numpy()[:, None] != block["node"].to_numpy()
            )
            assigned_cells = local_index.traverse(
                _normalize_embeddings(block["embedding"], local_index.width), 1
            )[:, 0]
            required_probes = [
                local_index.visits_to_reach(index_queries[i], assigned_cells[linked[i]])
                for i in np.flatnonzero(linked.any(axis=1))
            ]
            if required_probes:
                yield pa.record_batch(
                    list(count_unique(np.concatenate(required_probes))),
                    names=["visits", "links"],
                )

    counts = map_batches(vectors, count_links, "visits bigint, links bigint")
    return counts.groupBy("visits").agg(F.sum("links").alias("links")).toArrow()


def _search_neighbors(
    unique_vectors: DataFrame,
    index: MultiIndex,
    num_probes: int,
    threshold: float,
    tile_rows: int,
) -> DataFrame:
    broadcast_index = unique_vectors.sparkSession.sparkContext.broadcast(index)

    def find_probe_cells(block: pa.RecordBatch) -> list[pa.Array]:
        cells = broadcast_index.value.traverse(
            _normalize_embeddings(block["embedding"], broadcast_index.value.width),
            num_probes,
        )
        return [pa.array(list(cells), pa.list_(pa.int64()))]

    def verify_candidates(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        combined = (
            pa.concat_tables([queries, candidates], promote_options="default")
            .combine_chunks()
            .to_batches()[0]
        )
        points = _normalize_embeddings(
            combined["embedding"], combined["width"][0].as_py()
        )
        num_queries = len(queries)
        nodes = combined["node"].to_numpy()
        probe_cells = combined["route"].flatten().to_numpy().reshape(len(combined), -1)
        # A link is found twice if its endpoints probe each other's cells; report it only from the smaller node id.
        query_cells, cell_indices = np.unique(
            probe_cells[:num_queries, 0], return_inverse=True
        )
        is_mutual = np.stack(
            [
                (probe_cells[num_queries:] == query_cell).any(axis=1)
                for query_cell in query_cells
            ]
        )[cell_indices]
        should_report = ~is_mutual | (nodes[:num_queries, None] < nodes[num_queries:])
        query_idx, candidate_idx = np.nonzero(
            (points[:num_queries] @ points[num_queries:].T >= threshold) & should_report
        )
        return pa.table(
            summarize_links(
                query_idx,
                candidate_idx + num_queries,
                nodes,
                combined["copies"].to_numpy(),
            )
        )

    with_probes = materialize(
        append_columns(
            unique_vectors, find_probe_cells, "route array<bigint>", ROWS_PER_BLOCK
        ),
        "vector-routes",
    )
    queries, candidates = (
        with_probes.toDF(*with_probes.columns).withColumn("cell", cell)
        for cell in (F.explode("route"), F.get("route", 0))
    )
    return salted_cogroup(
        queries,
        candidates,
        ["label", "width", "cell"],
        verify_candidates,
        LINK_SUMMARY_SCHEMA,
        tile_rows,
    )
