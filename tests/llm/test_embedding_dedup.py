import math

import numpy as np

from artloom.llm.embedding_dedup import find_embedding_duplicates
from artloom.llm.multi_index import MultiIndex
from tests.compare import assert_rows
from tests.llm import brute_force
from tests.llm.samples import with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def test_traversal_visits_cells_in_distance_order():
    points = np.random.default_rng(0).standard_normal((200, 6))
    index = MultiIndex.fit(points, 5)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    cells_by_distance = np.linalg.norm(points[:, None] - centroids, axis=2).argsort(
        axis=1
    )
    assert np.array_equal(index.traverse(points, 3), cells_by_distance[:, :3])
    assert np.array_equal(index.traverse(points, 99), cells_by_distance)
    assert index.visits_to_reach(points[0], cells_by_distance[0]).tolist() == list(
        range(1, 26)
    )


def test_links_have_high_recall_and_no_false_positives(table):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((500, 32))
    cluster_ids = np.concatenate([np.zeros(400, int), rng.integers(500, size=1000)])
    vectors = centroids[cluster_ids] + rng.standard_normal((1400, 32)) * rng.uniform(
        0, 0.2, (1400, 1)
    )
    rows = [
        (vec_id, vector.tolist(), int(vec_id % 5 == 0))
        for vec_id, vector in enumerate(vectors)
    ]
    input_df = with_conflicting_columns(
        table(VECTORS_SCHEMA, rows).repartition(3), "node", "kept"
    )
    actual = find_embedding_duplicates(input_df, tile_rows=100).collect()
    expected = brute_force.find_embedding_links(rows, 0.98)

    assert sorted(row.vec_id for row in actual) == list(expected)
    assert all(row.n_links <= expected[row.vec_id][0] for row in actual)
    assert all(
        expected[row.component_id][1] == expected[row.vec_id][1] for row in actual
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)
    for in_large_cluster in (True, False):
        subset = [
            row for row in actual if (cluster_ids[row.vec_id] == 0) == in_large_cluster
        ]
        assert sum(row.n_links for row in subset) >= 0.99 * sum(
            expected[row.vec_id][0] for row in subset
        )
    assert actual[0].measured_recall >= 0.99


def test_links_duplicates_but_not_invalid_or_mismatched_vectors(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [1.0, None, 3.0],
        [math.nan, 2.0, 3.0],
        [math.inf, 2.0, 3.0],
    ]
    unlinked_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2, 10)
    ]
    unlinked_rows += [
        (30, [1.0, 2.0, 3.0], None),
        (31, [1.0, 2.0, 3.0], None),
        (32, [1.0, 2.0, 3.0], 2),
    ]
    unlinked_rows += [
        (33, [1.0, 2.0, 3.0, 0.0], 1),
        (34, [-1.0, -2.0, -3.0], 1),
        (None, [1.0, 2.0, 3.0], 1),
    ]
    linked_rows = [(2, [1.0, 2.0, 3.0], 1)] * 2 + [
        (1, [1e30, 2e30, 3e30], 1),
        (3, [1e-30, 2e-30, 3e-30], 1),
    ]
    expected = [(row[0], 0, row[0], True) for row in unlinked_rows] + [
        (row[0], 3, 1, row[0] == 1) for row in linked_rows
    ]
    assert_rows(
        find_embedding_duplicates(
            table(VECTORS_SCHEMA, unlinked_rows + linked_rows)
        ).drop("measured_recall"),
        expected,
    )


def test_distinct_vectors_with_same_id_are_deduplicated_independently(table):
    rows = [
        (1, [1.0, 0.0], 1),
        (2, [1.0, 0.01], 1),
        (2, [0.0, 1.0], 1),
        (3, [0.01, 1.0], 1),
        (3, [-1.0, 0.0], 1),
    ]
    expected = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (2, 1, 2, True),
        (3, 1, 2, False),
        (3, 0, 3, True),
    ]
    assert_rows(
        find_embedding_duplicates(table(VECTORS_SCHEMA, rows)).drop("measured_recall"),
        expected,
    )


def test_empty_table(table):
    assert find_embedding_duplicates(table(VECTORS_SCHEMA, [])).isEmpty()
