"""Read and write Parquet tables with explicit schemas."""

import hashlib
import json
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import TypeVar
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from artloom.sources.paths import (
    exists,
    resolve_hadoop_path,
    is_committed,
    read_bytes,
    get_save_mode,
    write_bytes,
)
from artloom.sources.schemas import SCHEMAS
from artloom.sources.scratch import new_scratch_path

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the input table ``{folder}/{name}.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from joins and unions."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(F.lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def read_or_empty(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if the path does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else empty_table(spark, schema)
    )


def get_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer for ``rows``, tuned for images and video if there are binary columns.

    By default, Parquet buffers 100 rows before checking the page size, and builds dictionaries and statistics.
    """
    options = {}
    for name in (name for name, dtype in rows.dtypes if dtype == "binary"):
        options |= {
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 100,
            f"parquet.enable.dictionary#{name}": False,
            f"parquet.column.statistics.enabled#{name}": False,
        }
    return rows.write.options(**options)


def write_table(
    rows: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    replace: bool = False,
    file_rows: int = 0,
) -> DataFrame:
    """Write ``rows`` as Parquet to ``{folder}/{name}`` and read it back. Fail if it exists, unless ``replace`` is set.

    ``file_rows`` is the maximum number of records per file; 0 means no limit.
    """
    path = f"{folder}/{name}"
    mode = get_save_mode(rows.sparkSession, path, replace)
    options = {"partitionOverwriteMode": "static", "maxRecordsPerFile": file_rows}
    get_writer(rows).options(**options).parquet(path, mode, list(partition_by))
    return _read_back(rows, path)


def materialize(rows: DataFrame, prefix: str, file_rows: int = 0) -> DataFrame:
    """Truncate lineage via a scratch table. Unlike a checkpoint, this gives later joins accurate size statistics."""
    return write_table(
        rows, new_scratch_path(rows.sparkSession, prefix), "rows", file_rows=file_rows
    )


def split_by_files(df: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split a materialized table by file into up to ``num_splits`` similarly sized DataFrames, without a scan."""
    spark = df.sparkSession

    def get_file_size(path: str) -> int:
        filesystem, hadoop_path = resolve_hadoop_path(spark, path)
        return filesystem.getFileStatus(hadoop_path).getLen()

    files = sorted(map(unquote, df.inputFiles()), key=get_file_size, reverse=True)
    return [
        spark.read.schema(df.schema).parquet(*files[i::num_splits])
        for i in range(min(num_splits, len(files)))
    ]


def write_if_missing(
    rows: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    file_rows: int = 0,
) -> DataFrame:
    """Reuse the table if it is already committed, without evaluating ``rows``; otherwise write it from scratch."""
    path = f"{folder}/{name}"
    if is_committed(rows.sparkSession, path):
        return _read_back(rows, path)
    return write_table(
        rows, folder, name, partition_by, replace=True, file_rows=file_rows
    )


def input_fingerprint(rows: DataFrame) -> str:
    """Return a hash of the DataFrame's input file paths."""
    return hashlib.sha256("\n".join(sorted(rows.inputFiles())).encode()).hexdigest()[
        :32
    ]


def content_fingerprint(*tables: DataFrame) -> str:
    """Return a hash of the tables' contents, independent of row order and file layout. Requires one scan."""
    hashes = (
        table.selectExpr(f"xxhash64({i}, to_json(struct(*))) AS h")
        for i, table in enumerate(tables)
    )
    hash_sum = (
        reduce(DataFrame.union, hashes)
        .selectExpr("sum(CAST(h AS decimal(28)))")
        .first()[0]
    )
    return hashlib.sha256(str(hash_sum).encode()).hexdigest()[:32]


def register_job_parameters(
    spark: SparkSession, folder: str, **parameters: object
) -> None:
    """Save the job parameters in ``folder``. Raise ValueError if they differ from those of an earlier run."""
    path = f"{folder}/parameters.json"
    serialized = json.dumps(parameters, sort_keys=True).encode()
    if not exists(spark, path):
        write_bytes(spark, path, serialized)
    elif read_bytes(spark, path) != serialized:
        raise ValueError(
            f"{folder} holds a run with other parameters or inputs, see {path}. Give a new folder."
        )


def write_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write independent tables concurrently, using the keywords as table names, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    writes = (partial(write_table, df, folder, name) for name, df in tables.items())
    return dict(zip(tables, run_concurrently(spark, *writes)))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a table stored in a few small files across all cores before expensive per-row work.

    Inputs that already have enough partitions or files are returned unchanged, so large inputs are never shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > parallelism or len(df.inputFiles()) >= parallelism:
        return df
    return df.repartition(parallelism, *keys)


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .to(rows.schema.toNullable())
    )
