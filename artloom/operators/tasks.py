"""Run Python code, such as a user-supplied model or codec, on Arrow batches inside Spark tasks.

Models are always passed as *loaders*: picklable zero-argument functions that return the model. This keeps the weights
out of the serialized job, and each Python worker loads them once.
"""

import hashlib
import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, chain, groupby, starmap
from pathlib import Path
from typing import Any, TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from artloom.session import DEFAULT_SPARK_CONF
from artloom.sources.paths import write_bytes
from artloom.sources.scratch import new_scratch_path

Model = TypeVar("Model")
Loader = Callable[[], Model]

OUTPUT_BATCH_ROWS = 10_000
OUTPUT_BATCH_BYTES = 4 << 20
MODEL_BATCH_ROWS = 32
# Maximum number of rows held as Python objects at a time, along with their results.
CONVERSION_BATCH_ROWS = 16 * MODEL_BATCH_ROWS
MODELS_PER_WORKER = 6

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_loaded_models: dict[bytes, Any] = {}
_shipped_contexts: WeakSet = WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so that it does not need to be installed there."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(__file__).parents[1]
        if package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
                for source in package_dir.rglob("*.py"):
                    archive.write(source, source.relative_to(package_dir.parent))
            path = f"{new_scratch_path(spark, 'artloom')}.zip"
            write_bytes(spark, path, buffer.getvalue())
            spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)


def task_count(rows: DataFrame) -> int:
    """Return the partition count for a Python-heavy stage, which AQE would undersize based on its small input."""
    sc = rows.sparkSession.sparkContext
    if sc.master.partition("[")[0] == "local":
        return sc.defaultParallelism
    return max(
        sc.defaultParallelism,
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def per_worker(load: Loader[Model]) -> Loader[Model]:
    """Return a loader that caches the result of ``load`` per Python worker, across tasks and micro-batches."""
    return partial(
        _get_or_load_model, hashlib.sha256(cloudpickle.dumps(load)).digest(), load
    )


def _get_or_load_model(fingerprint: bytes, load: Loader[Model]) -> Model:
    if fingerprint not in _loaded_models:
        if len(_loaded_models) == MODELS_PER_WORKER:
            del _loaded_models[next(iter(_loaded_models))]
        _loaded_models[fingerprint] = load()
    return _loaded_models[fingerprint]


def release_memory() -> None:
    """Release unused memory to the OS. Spark keeps idle workers alive, and each would retain its peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def attempt(func: Callable, *args: Any) -> tuple[Any, str | None]:
    """Call ``func`` and return ``(result, None)``, or ``(None, message)`` if it raises, to isolate row failures."""
    try:
        return func(*args), None
    except Exception as error:
        return None, str(error) or type(error).__name__


def try_call_batch(
    model: Callable, requests: Sequence[tuple]
) -> list[tuple[Any, str | None]]:
    """Return ``(result, error)`` per argument tuple, calling ``model.batch`` with one list per argument if available.

    If the batch call fails or returns the wrong number of results, rows are retried individually to isolate failures.
    """
    if requests and hasattr(model, "batch"):
        results, error = attempt(lambda: list(model.batch(*map(list, zip(*requests)))))
        if not error and len(results) == len(requests):
            return [(result, None) for result in results]
    return [attempt(model, *request) for request in requests]


def try_call_in_batches(
    model: Callable,
    requests: Iterable[tuple[Any, str | None]],
    convert: Callable,
    rows: int = MODEL_BATCH_ROWS,
) -> Iterator[tuple[Any, str | None]]:
    """Yield each request's converted result or error, passing up to ``rows`` at a time to ``try_call_batch``.

    ``requests`` holds ``(args, error)`` pairs from preprocessing. Requests that already have an error skip the model.
    """
    for batch in batched(requests, rows if hasattr(model, "batch") else 1):
        results = iter(
            try_call_batch(model, [request for request, error in batch if not error])
        )
        for _, error in batch:
            result, error = (None, error) if error else next(results)
            yield (None, error) if error else attempt(convert, result)


def status_from_error(error_col: str = "error") -> Column:
    return F.when(F.isnull(error_col), "ok").otherwise("failed")


def arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Run a function from this package with ``mapInArrow``, using small batches unless the session sets a size."""
    ship_library(rows.sparkSession)
    if rows.sparkSession.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        rows.sparkSession.conf.set(
            _ARROW_BATCH_BYTES_KEY, DEFAULT_SPARK_CONF[_ARROW_BATCH_BYTES_KEY]
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return rows.mapInArrow(process_partition, schema)


def append_columns(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], list],
    output_ddl: str,
    batch_rows: int = 1024,
) -> DataFrame:
    """Add the ``output_ddl`` columns, which ``compute`` returns as arrays for up to ``batch_rows`` rows at a time."""
    schema = StructType(rows.schema.fields + StructType.fromDDL(output_ddl).fields)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, batch_rows):
            yield pa.record_batch(batch.columns + compute(batch), names=schema.names)

    return map_batches(rows, process_partition, schema)


def flat_map_rows(
    rows: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    output_ddl: str,
    keep: Sequence[str],
) -> DataFrame:
    """Emit a row per tuple yielded by ``func(*input_cols)``: the ``keep`` columns, then the ``output_ddl`` columns.

    Only ``input_cols`` are converted to Python objects; the ``keep`` columns stay in Arrow memory.
    """
    return flat_map_row_batches(
        rows, partial(starmap, func), input_cols, output_ddl, keep
    )


def flat_map_row_batches(
    rows: DataFrame,
    func: Callable[[Sequence[tuple]], Iterable[Iterable[tuple]]],
    input_cols: Sequence[str],
    output_ddl: str,
    keep: Sequence[str],
) -> DataFrame:
    """Like ``flat_map_rows``, but ``func`` takes up to ``MODEL_BATCH_ROWS`` rows and returns their results in order."""
    keep, output_schema = list(keep), StructType.fromDDL(output_ddl)
    output_arrow_schema = arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, CONVERSION_BATCH_ROWS):
            results = chain.from_iterable(
                map(func, batched(iter_records(batch, input_cols), MODEL_BATCH_ROWS))
            )
            yield from explode_batch(batch.select(keep), results, output_arrow_schema)

    pruned = rows.select(*dict.fromkeys([*keep, *input_cols]))
    return map_batches(
        pruned,
        process_partition,
        StructType([pruned.schema[name] for name in keep] + output_schema.fields),
    )


def apply_model(
    rows: DataFrame,
    load_model: Loader[Callable],
    input_cols: Sequence[str],
    result_ddl: str,
    keep: Sequence[str],
) -> DataFrame:
    """Apply a model to every row and add the ``result_ddl`` column (``"name type"``), ``error`` and ``status``.

    An exception in a model call fails only that row. A model that cannot be loaded fails the job.
    """
    get_model = per_worker(load_model)

    def predict_batch(requests: Sequence[tuple]) -> Iterator[list[tuple]]:
        return ([outcome] for outcome in try_call_batch(get_model(), requests))

    predictions = flat_map_row_batches(
        rows, predict_batch, input_cols, f"{result_ddl}, error string", keep
    )
    return predictions.withColumn("status", status_from_error())


def map_ordered_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    input_cols: Sequence[str],
    output_ddl: str,
    least_tasks: int = 1,
) -> DataFrame:
    """Stream each group's ``input_cols``, sorted by ``order_by``, through ``func``.

    The result has the ``keys`` columns, then the ``output_ddl`` columns. Spark's external sort orders the rows and
    ``func`` receives an iterator, so no group is held in memory.
    """
    num_keys = len(keys)
    num_partitions = max(task_count(rows), least_tasks)
    sorted_df = (
        rows.repartition(num_partitions, *keys)
        .sortWithinPartitions(*keys, *order_by)
        .select(*keys, *input_cols)
    )
    schema = StructType(
        sorted_df.schema.fields[:num_keys] + StructType.fromDDL(output_ddl).fields
    )
    output_arrow_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for record in iter_records(batch, [*keys, *input_cols])
        )
        results = (
            key + result
            for key, group in groupby(records, lambda record: record[:num_keys])
            for result in func(record[num_keys:] for record in group)
        )
        yield from to_batches(results, output_arrow_schema)

    return map_batches(sorted_df, process_partition, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, rows)
        for batch in batches
        for start in range(0, len(batch), rows)
    )


def iter_records(batch: pa.RecordBatch, columns: Sequence[str]) -> Iterator[tuple]:
    """Iterate over the rows of the given columns as tuples of Python values."""
    return zip(*(to_python_list(batch[name]) for name in columns))


def to_python_list(column: pa.Array) -> list:
    """Convert an Arrow array to a list, using NumPy (10x faster than ``to_pylist``) when that is lossless."""
    is_numeric = pa.types.is_integer(column.type) or pa.types.is_floating(column.type)
    if _is_variable_width(column.type) or (is_numeric and not column.null_count):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(columns, schema=schema)
        for columns in _iter_column_chunks(rows, schema.types)
    )


def explode_batch(
    batch: pa.RecordBatch, results: Iterable[Iterable[tuple]], result_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Repeat each row of ``batch`` once per tuple in its entry of ``results``, appending the tuple as new columns."""
    indexed_results = (
        (i, *result) for i, row_results in enumerate(results) for result in row_results
    )
    for indices, *columns in _iter_column_chunks(
        indexed_results, [pa.int64(), *result_schema.types]
    ):
        arrays = (
            batch.take(pa.array(indices, pa.int64())).columns
            + pa.record_batch(columns, schema=result_schema).columns
        )
        yield pa.record_batch(arrays, names=batch.schema.names + result_schema.names)


def _is_variable_width(data_type: pa.DataType) -> bool:
    return pa.types.is_string(data_type) or pa.types.is_binary(data_type)


def _iter_column_chunks(
    rows: Iterable[tuple], types: Sequence[pa.DataType]
) -> Iterator[list[tuple]]:
    """Transpose rows into columnar chunks of bounded size, since one small row can expand into many large images."""
    variable_width_indices = [
        i for i, data_type in enumerate(types) if _is_variable_width(data_type)
    ]
    chunk, chunk_bytes = [], 0
    for row in rows:
        chunk.append(row)
        for i in variable_width_indices:
            chunk_bytes += len(row[i] or "")
        if chunk_bytes >= OUTPUT_BATCH_BYTES or len(chunk) == OUTPUT_BATCH_ROWS:
            yield list(zip(*chunk))
            chunk, chunk_bytes = [], 0
    if chunk:
        yield list(zip(*chunk))
