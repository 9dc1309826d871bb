"""Joins and groupings for skewed keys."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from artloom.operators.tasks import arrow_schema, ship_library, task_count
from artloom.sources.scratch import checkpoint

MAX_BROADCAST_ROWS = 200_000


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split hot keys across tasks.

    Spark splits a skewed partition only if both inputs come directly from a shuffle. An input that was just
    aggregated or joined on the same key keeps its partitioning, so the hot key ends up in a single task. Wrapping the
    join keys in ``greatest(key, key)`` preserves their values but hides that partitioning from the planner. Small
    inputs are still broadcast based on their size.
    """
    keys = [on] if isinstance(on, str) else list(on)
    wrapped_keys = {key: F.expr(f"greatest(`{key}`, `{key}`)") for key in keys}
    return left.withColumns(wrapped_keys).join(
        right.withColumns(wrapped_keys), keys, how
    )


def prepare_build_side(
    df: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Prepare a narrow DataFrame for a join with large rows, such as images or vectors.

    The DataFrame is checkpointed and counted. If it is small, it is broadcast to avoid shuffling the large rows;
    otherwise Spark plans a regular join, which can spill.
    """
    df = checkpoint(df)
    return df.hint("broadcast") if df.count() <= max_broadcast_rows else df


def salt_large_groups(
    df: DataFrame, keys: Sequence[str], id_cols: Sequence[str], rows_per_part: int
) -> DataFrame:
    """Add a ``part`` salt column that splits each group into parts of up to roughly ``rows_per_part`` rows.

    Small groups get part 0. ``id_cols`` must identify a row within its group. ``df`` is read twice.
    """
    large_groups = (
        df.groupBy(*keys)
        .agg(F.ceil(F.count("*") / rows_per_part).alias("parts"))
        .filter("parts > 1")
    )
    salt = F.pmod(F.xxhash64(*id_cols), F.coalesce("parts", F.lit(1))).cast("int")
    return (
        skew_join(df, large_groups, keys, "left").withColumn("part", salt).drop("parts")
    )


def salted_cogroup(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str | StructType,
    tile_rows: int,
) -> DataFrame:
    """Cogroup by ``keys`` and apply ``func`` to tiles of up to roughly ``tile_rows`` rows per side.

    Both sides of a hot key are salted, and each pair of left and right salt values forms one tile. ``func`` should
    reduce its tile, for example to the best matches, and the caller merges the per-tile results.
    ``func`` is never called with an empty side. Rows must be distinct, and each side is read twice.
    """
    tagged_keys = left.select(*keys, F.lit(True).alias("is_left")).union(
        right.select(*keys, F.lit(False))
    )
    part_counts = tagged_keys.groupBy(*keys).agg(
        F.expr(f"ceil(count_if(is_left) / {tile_rows}) AS left_parts"),
        F.expr(f"ceil(count_if(NOT is_left) / {tile_rows}) AS right_parts"),
    )
    part_counts = prepare_build_side(
        part_counts.filter("left_parts > 0 AND right_parts > 0")
    )
    tile_keys = [*keys, "left_part", "right_part"]
    output_schema = arrow_schema(schema)

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        salt = F.when(
            F.col(f"{side}_parts") > 1, F.pmod(F.xxhash64(*df.columns), f"{side}_parts")
        ).otherwise(0)
        return (
            skew_join(df, part_counts, keys)
            .withColumn(f"{side}_part", salt)
            .withColumn(
                f"{other_side}_part",
                F.expr(f"explode(sequence(0L, {other_side}_parts - 1))"),
            )
            .select(*df.columns, "left_part", "right_part")
            .repartition(task_count(df), *tile_keys)
            .groupBy(*tile_keys)
        )

    def reduce_tile(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        return (
            func(left_table, right_table)
            if len(left_table) and len(right_table)
            else output_schema.empty_table()
        )

    ship_library(left.sparkSession)
    return (
        group_by_tile(left, "left", "right")
        .cogroup(group_by_tile(right, "right", "left"))
        .applyInArrow(reduce_tile, schema)
    )
