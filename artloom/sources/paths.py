"""Path utilities backed by the same Hadoop file systems that Spark uses for I/O."""

from functools import lru_cache

from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether a Spark job has finished writing ``folder``."""
    return exists(spark, f"{folder}/_SUCCESS")


def get_save_mode(spark: SparkSession, path: str, replace: bool) -> str:
    """Return the save mode for a table. Even with ``replace``, a non-empty folder not written by Spark is rejected."""
    if not replace:
        return "errorifexists"
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    is_table = is_committed(spark, path) or exists(spark, f"{path}/_temporary")
    if (
        not is_table
        and filesystem.exists(hadoop_path)
        and filesystem.listStatusIterator(hadoop_path).hasNext()
    ):
        raise FileExistsError(
            f"{path} is not a table that Spark wrote, so it is not replaced."
        )
    return "overwrite"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI for tasks to open directly. Raise ValueError if PyArrow cannot access it."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    uri = filesystem.makeQualified(hadoop_path).toString()
    arrow_path(uri)
    return uri


@lru_cache
def arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI from ``qualify_path`` to an Arrow file system and path, for use inside tasks."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    try:
        filesystem, path = fs.FileSystem.from_uri(
            f"s3:{rest}" if scheme == "s3a" else uri
        )
        filesystem.get_file_info(path)
    except (OSError, ValueError) as error:
        raise ValueError(
            f"This job's tasks open {uri} through PyArrow, which does not read Hadoop's settings and cannot reach it. "
            "Give a mounted folder, or one on HDFS, S3 or GCS with credentials in the environment."
        ) from error
    return filesystem, path


def get_next_partition_number(spark: SparkSession, folder: str, column: str) -> int:
    """Return N + 1 for the highest ``column=N`` partition in ``folder``, or 1 if there is none."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    children = (
        filesystem.listStatus(hadoop_path) if filesystem.exists(hadoop_path) else []
    )
    partition_specs = (child.getPath().getName().partition("=") for child in children)
    return 1 + max(
        (int(value) for name, _, value in partition_specs if name == column), default=0
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
