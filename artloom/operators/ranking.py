"""Ranking, row numbering and sampling without sorting an entire table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from artloom.sources.scratch import checkpoint


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``row_number() OVER (PARTITION BY within ORDER BY order_by)`` as the bigint column ``name``.

    Scales to groups of any size: rows are range-partitioned, so a large group spans several partitions. A row's number
    is its position within its group in that partition plus the group's row count in earlier partitions. The
    ``within`` columns must not contain nulls.
    """
    sorted_df = checkpoint(
        df.repartitionByRange(*within, *order_by)
        .sortWithinPartitions(*within, *order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _run",
            "monotonically_increasing_id() AS _place",
        )
    )
    run_stats = sorted_df.groupBy(*within, "_run").agg(
        F.count("*").alias("_length"), F.max("_place").alias("_last")
    )
    cumulative_count = F.sum("_length").over(
        Window.partitionBy(*within).orderBy("_run")
    )
    offsets = run_stats.select(
        *within, "_run", (cumulative_count - F.col("_last")).alias("_shift")
    )
    with_offsets = sorted_df.join(offsets, [*within, "_run"], "left")
    return with_offsets.select(*df.columns, F.expr("_place + _shift").alias(name))


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, name: str = "rank"
) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, ranked from 1. Each partition emits only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(name, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_rows_per_group(
    df: DataFrame,
    within: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    name: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1. Spark applies the group limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn(name, rank).filter(F.col(name) <= n)


def sample_exact(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows, or all rows if there are fewer, and add their ``sample_rank``.

    Rows are selected by a hash of the seed and key, so the sample is independent of row order and partitioning.
    """
    sample_key = F.md5(F.concat_ws(":", F.lit(str(seed)), key))
    return top_rows(
        df.withColumn("_draw", sample_key), ["_draw", key], size, "sample_rank"
    ).drop("_draw")
