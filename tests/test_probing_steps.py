"""Tests for batched probing when many queries are routed to the same tile."""

import numpy as np

from artloom.operators.neighbours import VectorIndex
from tests.compare import assert_rows


def test_batched_probing_returns_neighbours_for_all_queries(table, monkeypatch):
    monkeypatch.setattr("artloom.operators.cell_join._VISITORS_PER_STEP", 7)
    points = np.random.default_rng(4).integers(0, 9, (60, 3)).astype(float)
    vectors_df = table(
        "vec_id bigint, embedding array<float>", list(enumerate(points.tolist()))
    )
    index = VectorIndex.build(vectors_df, lloyd_steps=0)
    result_df = index.search(
        vectors_df.withColumnRenamed("vec_id", "query_id"), 2, probes=len(index.cells)
    )
    nearest = (
        np.square(points[:, None] - points)
        .sum(axis=2)
        .argsort(axis=1, kind="stable")[:, :2]
        .tolist()
    )
    expected = [
        (query, rank, vec_id)
        for query, vec_ids in enumerate(nearest)
        for rank, vec_id in enumerate(vec_ids, 1)
    ]
    assert_rows(result_df.select("query_id", "rank", "vec_id"), expected)
