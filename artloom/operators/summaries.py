"""Helpers for joining aggregates back to rows and adding zero-count rows to reports."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from artloom.operators.skew import skew_join

LABELS_PER_BUCKET = 1024


def with_global_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Add the columns of the single-row DataFrame ``stats`` to every row using a scalar subquery."""
    return df.withColumn("_figures", stats.select(F.struct("*")).scalar()).select(
        *df.columns, "_figures.*"
    )


def with_group_stats(
    df: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add per-group aggregates (global if ``group_cols`` is empty) without moving a whole group into one task."""
    stats = df.groupBy(*group_cols).agg(*aggregates)
    return (
        skew_join(df, stats, group_cols) if group_cols else with_global_stats(df, stats)
    )


def cross_join_labels(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Cross join a report with the distinct rows of ``vocabulary``, so that empty combinations also get a row.

    Labels are hashed into buckets of bounded size and each row joins every bucket, so any number of labels works.
    """
    labels = vocabulary.distinct()
    num_buckets = labels.selectExpr(f"1 + count(*) DIV {LABELS_PER_BUCKET}").scalar()
    bucketed_labels = labels.withColumn(
        "_share", F.pmod(F.xxhash64(*labels.columns), num_buckets)
    )
    exploded = df.withColumn("_shares", num_buckets).withColumn(
        "_share", F.expr("explode(sequence(0L, _shares - 1))")
    )
    return exploded.join(bucketed_labels, "_share").drop("_share", "_shares")


def unpivot_counts(label_col: str, *count_dfs: DataFrame) -> DataFrame:
    """Unpivot single-row DataFrames of counts into one (``label_col``, ``n``) row per input column."""
    return reduce(
        DataFrame.union,
        (df.unpivot([], df.columns, label_col, "n") for df in count_dfs),
    )
