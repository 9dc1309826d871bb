"""Tests for the generic operators, focusing on hot keys and code paths that only large inputs trigger."""

import random
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from artloom.operators import distributions
from artloom.operators.components import connected_components
from artloom.operators.ranking import with_row_number, sample_exact
from artloom.operators.skew import (
    prepare_build_side,
    salted_cogroup,
    skew_join,
    salt_large_groups,
)
from artloom.operators.summaries import cross_join_labels
from artloom.operators.tasks import (
    OUTPUT_BATCH_BYTES,
    apply_model,
    explode_batch,
    map_ordered_groups,
    per_worker,
)
from tests.compare import assert_rows, collect_sorted_rows
from tests.inspection import get_final_plan, settings


def test_with_row_number_spreads_hot_key_across_partitions(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 3 > 0, 'hot', string(id % 7)) AS name", "id * 37 % 1001 AS score", "id"
    )
    group_counts, expected = Counter(), []
    for name, score, row_id in sorted(
        collect_sorted_rows(df), key=lambda row: (-row[1], row[2])
    ):
        group_counts[name] += 1
        expected.append((name, score, row_id, group_counts[name]))
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 9,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        ranked_df = with_row_number(
            df, [F.desc("score"), "id"], "rank", within=["name"]
        )
        assert_rows(ranked_df, expected)
        assert (
            ranked_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 1000
        )


def test_sample_is_exact_and_independent_of_partitioning(spark):
    df = spark.range(500)
    sample = collect_sorted_rows(sample_exact(df, "id", 20, seed=1))
    assert sorted(rank for _, rank in sample) == list(range(1, 21))
    assert sample == collect_sorted_rows(
        sample_exact(df.repartition(7), "id", 20, seed=1)
    )
    assert sample != collect_sorted_rows(sample_exact(df, "id", 20, seed=2))


def test_skew_join_triggers_aqe_skew_handling_unlike_plain_join(spark):
    ids_df = spark.range(0, 60_000, numPartitions=6)
    facts_df = ids_df.selectExpr(
        "if(id % 4 > 0, 0, id) AS key", "md5(string(id)) AS value"
    )
    totals_df = facts_df.groupBy("key").count()
    skew_conf = {
        "spark.sql.shuffle.partitions": 8,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_conf):
        assert "skew=true" not in get_final_plan(
            facts_df.join(totals_df, "key", "left").agg(F.max("value"), F.sum("count"))
        )
        assert "skew=true" in get_final_plan(
            skew_join(facts_df, totals_df, "key", "left").agg(
                F.max("value"), F.sum("count")
            )
        )


@pytest.mark.parametrize(
    ("limit", "join"), [(100, "BroadcastHashJoin"), (99, "SortMergeJoin")]
)
def test_build_side_is_broadcast_only_within_row_limit(spark, limit, join):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert join in get_final_plan(
            spark.range(1000).join(prepare_build_side(spark.range(100), limit), "id")
        )


def test_salting_limits_group_size_and_preserves_row_count(spark):
    df = spark.range(3000).selectExpr("if(id < 2000, -1, id % 100) AS key", "id")
    bucket_sizes = Counter(
        collect_sorted_rows(salt_large_groups(df, ["key"], ["id"], 200), "key", "part")
    )
    assert bucket_sizes.total() == 3000
    assert max(bucket_sizes.values()) < 260
    assert {salt for key, salt in bucket_sizes if key >= 0} == {0}


def test_salted_cogroup_covers_each_matching_pair_exactly_once(spark):
    left_df = spark.range(400).selectExpr("if(id < 300, 0, id % 4) AS key", "id")
    right_df = spark.range(300).selectExpr("if(id < 200, 0, 2 + id % 4) AS key", "id")

    def count_rows(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.table({"ours": [len(left)], "theirs": [len(right)]})

    tiles = collect_sorted_rows(
        salted_cogroup(
            left_df, right_df, ["key"], count_rows, "ours bigint, theirs bigint", 50
        )
    )
    assert (
        sum(left_count * right_count for left_count, right_count in tiles)
        == left_df.join(right_df, "key").count()
    )
    assert max(map(max, tiles)) < 80


@pytest.mark.parametrize(
    "chain", [random.Random(0).sample(range(-50, 250), 300), list(range(-50, 250))]
)
def test_connected_components_of_long_chain_star_and_pair(table, chain):
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 1200)),
        (7001, 7000),
        (7000, 7001),
        (9, 9),
        (600, 600),
    ]
    expected = [(node, -50) for node in chain] + [
        (node, 1000) for node in [1500, *range(1000, 1200)]
    ]
    components_df = connected_components(table("a bigint, b bigint", edges))
    assert_rows(components_df, [*expected, (7000, 7000), (7001, 7000)])


@pytest.mark.parametrize(
    "values", [[0, 1, 2], [5, 5], list(np.linspace(0.1, 0.7, 31)), [-3.5, 1e6, 2, 2, 2]]
)
def test_histogram_matches_numpy(table, values):
    counts, edges = np.histogram(values, bins=6)
    values_df = distributions.observation_values(
        table("x double", [(None,), *((float(value),) for value in values)]), "x"
    )
    assert_rows(
        distributions.histogram(values_df, 6),
        zip(range(6), edges, edges[1:], counts.tolist()),
    )


def test_box_plot_whiskers_are_clamped_to_quartiles(table):
    counts_df = distributions.value_counts(
        table("g string, x int", [("a", x) for x in (0, 100, 100, 100)]), "x", ["g"]
    )
    stats_df = distributions.box_plot_stats(counts_df, ["g"])
    assert_rows(
        stats_df.select("q1", "q3", "whisker_low", "whisker_high", "outliers"),
        [(75, 100, 75, 100, 1)],
    )


def test_kernel_density_is_null_for_zero_variance(table):
    counts_df = distributions.value_counts(
        table("g string, x int", [("one", 4), ("equal", 7), ("equal", 7)]), "x", ["g"]
    )
    density_df = distributions.kernel_density(counts_df, 3, ["g"])
    assert_rows(
        density_df.select("position", "density"), [(4, None)] * 3 + [(7, None)] * 3
    )


def test_cross_join_labels_handles_large_vocabulary(spark):
    joined_df = cross_join_labels(spark.range(2).toDF("row"), spark.range(10_001))
    assert_rows(
        joined_df, [(row, label) for row in range(2) for label in range(10_001)]
    )


def test_batch_inference_falls_back_to_per_row_calls_on_failure(spark):
    def load_model():
        def divide(x: int) -> int:
            return -(100 // x)

        divide.batch = lambda xs: [100 // x for x in xs]
        return divide

    result_df = apply_model(
        spark.range(64, numPartitions=1), load_model, ["id"], "y int", ["id"]
    )
    expected = [
        (0, None),
        *((x, 100 // x * (-1 if x < 32 else 1)) for x in range(1, 64)),
    ]
    assert_rows(result_df.select("id", "y"), expected)


def test_inference_error_fails_only_affected_row(table):
    result_df = apply_model(
        table("x int", [(0,), (4,), (None,)]),
        lambda: lambda x: 8 // x,
        ["x"],
        "y int",
        ["x"],
    )
    assert_rows(
        result_df.select("x", "y", "status"),
        [(0, None, "failed"), (4, 2, "ok"), (None, None, "failed")],
    )


def test_model_load_error_fails_job(table):
    with pytest.raises(Exception, match="no-such-weights"):
        apply_model(
            table("x int", [(1,)]),
            partial(open, "no-such-weights"),
            ["x"],
            "y int",
            ["x"],
        ).collect()


def test_loader_runs_once_per_process():
    assert per_worker(partial(list, "ab"))() is per_worker(partial(list, "ab"))()
    assert per_worker(partial(list, "cd"))() == ["c", "d"]


def test_groups_stay_complete_and_ordered_across_arrow_batches(spark):
    df = (
        spark.range(100)
        .selectExpr("id % 2 AS key", "-id AS place", "id")
        .repartition(5)
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        result_df = map_ordered_groups(
            df,
            ["key"],
            ["place"],
            lambda group: [([n for (n,) in group],)],
            ["id"],
            "ids array<bigint>",
        )
        assert_rows(
            result_df, [(0, list(range(98, -1, -2))), (1, list(range(99, 0, -2)))]
        )


def test_large_outputs_are_split_into_multiple_batches():
    results = [[(bytes(OUTPUT_BATCH_BYTES // 2),)] * 5]
    batches = explode_batch(
        pa.record_batch({"id": [1]}), results, pa.schema({"content": pa.binary()})
    )
    assert [batch["id"].to_pylist() for batch in batches] == [[1, 1], [1, 1], [1]]
