"""Tests for the memory overhead of vector search tasks, excluding their input."""

import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest

from artloom import standins
from artloom.operators.cells import Cells
from artloom.operators.neighbours import VectorIndex
from artloom.operators.vector_block import VectorBlock
from artloom.retrieval.embedding import embed_texts
from artloom.sources.scratch import checkpoint
from tests.compare import assert_rows
from tests.inspection import get_plan


def measure_peak_memory(func: Callable) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_block_search_peak_memory_is_under_twice_input_size():
    vectors = np.random.default_rng(1).random((60_000, 64), np.float32)
    members = pa.table(
        {
            "key": np.arange(60_000),
            "embedding": pa.FixedSizeListArray.from_arrays(vectors.ravel(), 64),
        }
    )
    assert (
        measure_peak_memory(
            lambda: VectorBlock(members, ["key"], 3).search(vectors[:5])
        )
        < 2 * vectors.nbytes
    )


def test_lower_bounds_peak_memory_is_under_twice_output_size():
    rng = np.random.default_rng(1)
    cells = Cells(
        rng.random((500, 8)), np.ones(500, int), np.ones(500), np.zeros(500, int)
    )
    queries = rng.random((4000, 8), np.float32)
    assert measure_peak_memory(lambda: cells.floors(queries)) < 2 * 8 * len(
        queries
    ) * len(cells)


def test_embedding_materializes_one_encoder_batch_at_a_time(table, monkeypatch):
    monkeypatch.setattr(
        "artloom.retrieval.embedding.map_batches", lambda df, func, schema: func
    )
    embed = embed_texts(table("text string", []), standins.letter_encoder)
    batch = pa.record_batch({"text": ["a" * 2000, None, "b" * 2000] * 2000})
    results = []
    assert (
        measure_peak_memory(lambda: results.extend(embed([batch]))) < batch.nbytes / 2
    )
    assert (
        results[0]["embedding"].to_pylist()
        == [[1000] + [0] * 25, None, [0, 1000] + [0] * 24] * 2000
    )


@pytest.mark.parametrize("is_exact", [False, True])
def test_embedding_and_routing_use_one_python_worker_per_task(
    table, monkeypatch, is_exact
):
    texts_df = table(
        "query_id bigint, text string",
        [(n, "a" * n + "b" * (40 - n)) for n in range(40)],
    )
    queries_df = embed_texts(texts_df, standins.letter_encoder, keep=["query_id"])
    map_in_arrow_counts = []
    index = VectorIndex.build(
        queries_df.withColumnRenamed("query_id", "vec_id"), lloyd_steps=0
    )

    def checkpoint_spy(df):
        map_in_arrow_counts.append(get_plan(df).count("MapInArrow"))
        return checkpoint(df)

    monkeypatch.setattr("artloom.operators.cell_join.checkpoint", checkpoint_spy)
    results_df = (
        index.nearest(queries_df, 1, tile_bytes=2_000)
        if is_exact
        else index.search(queries_df, 1, probes=1)
    )
    assert_rows(results_df, [(n, 1, n, 0) for n in range(40)])
    assert max(map_in_arrow_counts) == 1
