"""Sampling and aggregation helpers whose results are safe to collect because a parameter bounds their size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artloom.operators.tasks import map_batches


def sample_by_hash(df: DataFrame, key: Sequence[str], size: int) -> DataFrame:
    """Return the ``size`` rows with the smallest ``key`` hash, in hash order, regardless of partitioning."""
    fraction = min(1.0, (2 * size + 100) / max(df.count(), 1))
    normalized_hash = F.shiftrightunsigned(F.xxhash64(*key), 11) / 2.0**53
    return (
        df.filter(normalized_hash < fraction)
        .orderBy(normalized_hash, *df.columns)
        .limit(size)
    )


def sum_partition_counters(
    df: DataFrame, count_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int
) -> np.ndarray:
    """Compute ``size`` counters per partition with ``count_fn`` and return their element-wise sum."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = count_fn(batches)
        nonzero_slots = np.flatnonzero(counters)
        yield pa.record_batch(
            {"slot": nonzero_slots, "n": counters[nonzero_slots].astype(np.int64)}
        )

    sums = (
        map_batches(df, count_partition, "slot bigint, n bigint")
        .groupBy("slot")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    totals = np.zeros(size, np.int64)
    totals[sums["slot"].to_numpy()] = sums["n"].to_numpy()
    return totals
