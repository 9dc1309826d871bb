"""Neighbours do not depend on how the work is divided, ties and copies included."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from artloom.operators.cells import MAX_CENTROID_BYTES, Cells, choose_cell_count
from artloom.operators.neighbours import (
    MAX_UPDATES,
    TILE_BYTES,
    VectorIndex,
    find_exact_neighbours,
)
from artloom.operators.vector_block import VectorBlock, to_matrix
from tests.compare import assert_rows, collect_sorted_rows
from tests.inspection import stages_of

RNG = np.random.default_rng(1)
POINTS = {
    "uniform": RNG.normal(size=(400, 8)),
    "clustered": RNG.normal(size=(400, 8))
    + 50 * RNG.normal(size=(10, 8)).repeat(40, axis=0),
    "ties and copies": np.vstack(
        [RNG.integers(0, 3, size=(250, 8)), np.ones((150, 8))]
    ),
}


def exact(
    queries: np.ndarray, vectors: np.ndarray, k: int, exclude_self: bool = False
) -> list[tuple]:
    neighbours = []
    for query_id, query in enumerate(queries.astype(np.float32).astype(float)):
        distances = np.square(vectors.astype(np.float32) - query).sum(axis=1)
        order = [
            row
            for row in np.argsort(distances, kind="stable").tolist()
            if not (exclude_self and row == query_id)
        ]
        neighbours += [
            (query_id, rank, row, distances[row])
            for rank, row in enumerate(order[:k], start=1)
        ]
    return neighbours


def make_vector_df(table, key: str, points: np.ndarray):
    return table(
        f"{key} bigint, embedding array<float>", list(enumerate(points.tolist()))
    ).repartition(3)


@pytest.mark.parametrize("shape", POINTS)
@pytest.mark.parametrize(
    ("queries", "tile_bytes"), [(400, TILE_BYTES), (10, 16_000), (400, 8_000)]
)
def test_exact_search(table, shape, queries, tile_bytes):
    points = POINTS[shape]
    inputs = make_vector_df(table, "query_id", points[:queries]), make_vector_df(
        table, "vec_id", points
    )
    assert_rows(
        find_exact_neighbours(*inputs, 4, True, tile_bytes),
        exact(points[:queries], points, 4, exclude_self=True),
    )


def test_search_with_fewer_than_k_vectors(table):
    queries = POINTS["uniform"][:20]
    vectors = POINTS["uniform"][20:23]
    queries_df = make_vector_df(table, "query_id", queries)
    vectors_df = make_vector_df(table, "vec_id", vectors)
    assert_rows(
        find_exact_neighbours(queries_df, vectors_df, 5, tile_bytes=128),
        exact(queries, vectors, 5),
    )
    assert_rows(
        VectorIndex.build(vectors_df).search(queries_df, 5, probes=1),
        exact(queries, vectors, 5),
    )


@pytest.mark.parametrize(
    ("shape", "tile_bytes"), [("clustered", 4_000), ("ties and copies", TILE_BYTES)]
)
def test_updated_index_preserves_centroids_and_returns_only_current_vectors(
    table, shape, tile_bytes
):
    points = POINTS[shape]
    initial = VectorIndex.build(
        make_vector_df(table, "vec_id", points[:300]), lloyd_steps=0
    )
    # Append vectors, then empty entire cells by updating some vectors under the same IDs and deleting others.
    changed = np.vstack([points[:60] + 1000, points[60:350]])
    index = initial.updated(make_vector_df(table, "vec_id", points), 0).updated(
        make_vector_df(table, "vec_id", changed), 0
    )
    assert (index.cells.centres[: len(initial.cells)] == initial.cells.centres).all()
    assert [index.cells.sizes[run].sum() for run in index.cells.runs] == [240, 50, 60]
    queries = np.vstack([points[::5], changed[:10]])
    assert_rows(
        index.nearest(make_vector_df(table, "query_id", queries), 4, False, tile_bytes),
        exact(queries, changed, 4),
    )


def test_index_is_rebuilt_when_empty_or_at_max_updates(table):
    empty_df, vectors_df = (
        make_vector_df(table, "vec_id", POINTS["uniform"][:count]) for count in (0, 50)
    )
    populated = VectorIndex.build(empty_df).updated(vectors_df, 0)
    rebuilt = replace(populated, updates=MAX_UPDATES).updated(vectors_df, 0)
    assert [
        (index.updates, index.cells.sizes.sum()) for index in (populated, rebuilt)
    ] == [(0, 50), (0, 50)]
    assert populated.updated(empty_df, 0).members.isEmpty()


def test_prunes_cells_outside_search_radius(table):
    points = POINTS["clustered"]
    cells = VectorIndex.build(make_vector_df(table, "vec_id", points)).cells
    assert cells.sizes.sum() == len(points)
    assert cells.within(points, np.full(len(points), 4.0)).mean() < 0.25


@pytest.mark.parametrize("shape", POINTS)
def test_approximate_search_meets_target_recall_regardless_of_partitioning(
    table, shape
):
    points = POINTS[shape]

    def search(num_partitions: int, tile_bytes: int) -> list[tuple]:
        queries_df, vectors_df = (
            make_vector_df(table, key, points).repartition(num_partitions)
            for key in ("query_id", "vec_id")
        )
        index = VectorIndex.build(vectors_df)
        return collect_sorted_rows(
            index.search(
                queries_df,
                5,
                index.probes_for(queries_df, 5, 0.9, True),
                True,
                tile_bytes,
            )
        )

    kth_distances = {
        query: distance
        for query, _, _, distance in exact(points, points, 5, exclude_self=True)
    }
    actual = search(2, TILE_BYTES)
    assert len(actual) == 5 * len(points) and actual == search(7, 10_000)
    assert (
        np.mean(
            [
                distance <= kth_distances[query] + 1e-9
                for query, _, _, distance in actual
            ]
        )
        >= 0.9
    )


def test_block_search_is_exact_with_large_offset_and_outlier():
    vectors = np.vstack(
        [np.full((1, 4), 1e30), 1e6 + RNG.integers(0, 9, size=(5000, 4)) / 4]
    ).astype(np.float32)
    block = VectorBlock(
        pa.table({"id": range(len(vectors)), "embedding": list(vectors)}), ["id"], 3
    )
    rows, distances = block.search(vectors[1:300])
    expected = exact(vectors[1:300], vectors, 3)
    assert block.members["id"].take(rows.ravel()).to_pylist() == [
        row for _, _, row, _ in expected
    ]
    assert distances.ravel().tolist() == [distance for *_, distance in expected]


def test_rejects_mismatched_embedding_dimensions():
    with pytest.raises(ValueError, match="one length"):
        to_matrix(pa.array([[1.0], [1.0, 2.0, 3.0]]))


@pytest.mark.parametrize("scale", [1e-20, 1.0, 1e30])
def test_distance_bounds_hold_for_extreme_scales_and_outliers(table, scale):
    rng = np.random.default_rng(2)
    points = np.vstack(
        [
            scale * (1e4 + rng.integers(0, 40, size=(150, 2))),
            rng.choice([-3e38, 0, 3e38], size=(30, 2)),
        ]
    )
    inputs = make_vector_df(table, "query_id", points), make_vector_df(
        table, "vec_id", points
    )
    assert_rows(
        find_exact_neighbours(*inputs, 3, tile_bytes=1_000),
        exact(points, points, 3),
        tolerance=0,
    )


def count_shuffled_rows(spark, table, points: np.ndarray) -> int:
    """Run a k-NN self-join in tiles of 250, verify the first 100 queries and return the shuffle write record count."""
    inputs = make_vector_df(table, "query_id", points), make_vector_df(
        table, "vec_id", points
    )
    with stages_of(spark) as stages:
        actual = collect_sorted_rows(
            find_exact_neighbours(*inputs, 2, True, tile_bytes=16_000)
        )
    assert [row[:3] for row in actual[:200]] == [
        row[:3] for row in exact(points[:100], points, 2, exclude_self=True)
    ]
    return sum(stage.shuffleWriteRecords() for stage in stages)


def test_shuffle_scales_near_linearly_on_clustered_vectors(spark, table):
    def make_clusters(count: int) -> np.ndarray:
        rng = np.random.default_rng(count)
        return rng.permutation(
            rng.normal(size=(100 * count, 8))
            + 50 * rng.normal(size=(count, 8)).repeat(100, axis=0)
        )

    assert count_shuffled_rows(
        spark, table, make_clusters(160)
    ) < 8**1.2 * count_shuffled_rows(spark, table, make_clusters(20))


def test_duplicate_vectors_do_not_cause_quadratic_shuffle(spark, table):
    points = np.vstack([np.ones((10_000, 8)), POINTS["clustered"]])
    assert count_shuffled_rows(spark, table, points) < 10 * len(points)


@pytest.mark.parametrize(
    "loads", [[1, 10**6], [10**4] * 100, [2**n for n in range(20)]]
)
def test_cell_count_scales_with_sqrt_of_index_size_across_loads(loads):
    assert (
        0.95
        <= len(build_cells_incrementally(loads, dimensions=8)) / sum(loads) ** 0.5
        <= 2
    )


def test_large_index_centroids_fit_memory_budget():
    assert (
        8 * 1024 * len(build_cells_incrementally([10**12] * 10, dimensions=1024))
        <= MAX_CENTROID_BYTES
    )


def build_cells_incrementally(load_sizes: list[int], dimensions: int) -> Cells:
    cells = Cells(None, np.zeros(0), None, None)
    for num_rows in load_sizes:
        num_cells = choose_cell_count(num_rows, dimensions, cells)
        cells = Cells(
            None,
            np.append(cells.sizes, np.full(num_cells, num_rows / num_cells)),
            None,
            None,
        )
    return cells
