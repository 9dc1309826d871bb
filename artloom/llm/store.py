"""Write-once, memory-mapped storage for named NumPy arrays in a folder shared by all tasks."""

from collections.abc import Mapping
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from artloom.llm.arrays import to_list_array
from artloom.sources.paths import arrow_path, resolve_hadoop_path, qualify_path

KEPT_BYTES = 256 << 20

_array_cache: dict[tuple[str, str], tuple[dict[str, np.ndarray], int]] = {}


def create_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder and return its fully qualified path for use in tasks. The folder must not already exist."""
    filesystem, path = resolve_hadoop_path(spark, folder)
    if filesystem.exists(path):
        raise FileExistsError(f"{folder} exists already.")
    filesystem.mkdirs(path)
    return qualify_path(spark, folder)


def write_arrays(folder: str, name: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write an uncompressed Arrow file via a temporary file, so failed or duplicate task attempts are safe."""
    filesystem, root = arrow_path(folder)
    batch = pa.record_batch(
        {
            key: to_list_array(values, np.array([0, len(values)]))
            for key, values in arrays.items()
        }
    )
    temp_path = f"{root}/.{name}.{uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)
    filesystem.move(temp_path, f"{root}/{name}")


def map_arrays(folder: str, name: str) -> dict[str, np.ndarray]:
    """Load a file's arrays: memory-mapped (zero-copy) on a mounted file system, otherwise read into memory."""
    filesystem, root = arrow_path(folder)
    open_file = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )
    with open_file(f"{root}/{name}") as file:
        batch = pa.ipc.open_file(file).get_batch(0)
    return {key: batch[key].values.to_numpy() for key in batch.schema.names}


def get_cached_arrays(folder: str, name: str) -> dict[str, np.ndarray]:
    """Load a frequently used file with ``map_arrays``, caching up to ``KEPT_BYTES`` per worker across tasks.

    A cache miss evicts entries from other folders. Files within a folder are accessed cyclically, so the first ones
    stay cached and the rest are reopened on each access; evicting the oldest entry would make every access a miss.
    """
    if (folder, name) not in _array_cache:
        arrays = map_arrays(folder, name)
        for stale_key in [key for key in _array_cache if key[0] != folder]:
            del _array_cache[stale_key]
        size = sum(values.nbytes for values in arrays.values())
        if (
            size + sum(cached_size for _, cached_size in _array_cache.values())
            > KEPT_BYTES
        ):
            return arrays
        _array_cache[folder, name] = arrays, size
    return _array_cache[folder, name][0]


def add_key_prefix(
    prefix: str, arrays: Mapping[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Namespace the array keys under ``prefix`` so that ``part`` can extract them later."""
    return {f"{prefix}.{key}": values for key, values in arrays.items()}


def part(prefix: str, arrays: Mapping[str, np.ndarray]) -> dict[str, np.ndarray]:
    return {
        key.removeprefix(f"{prefix}."): values
        for key, values in arrays.items()
        if key.startswith(f"{prefix}.")
    }
