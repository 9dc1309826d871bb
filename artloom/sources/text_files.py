"""Order-preserving text file I/O, with reads parallelized across file splits."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from artloom.operators.skew import prepare_build_side
from artloom.sources.paths import exists, resolve_hadoop_path, read_bytes, write_bytes
from artloom.sources.tables import materialize

MAX_BROADCAST_SPLITS = 1_000_000


def read_numbered_lines(spark: SparkSession, path: str, **columns: Column) -> DataFrame:
    """Read each LF-delimited line as ``value``, with its ``file``, 1-based ``line`` number and any extra ``columns``.

    Line numbers are the position within a split plus the line count of earlier splits, which avoids sorting the lines.
    The lines are materialized because a second scan might use different split boundaries.
    """
    exprs = (
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() place",
    )
    lines = materialize(
        spark.read.text(path, lineSep="\n")
        .selectExpr("value", *exprs)
        .withColumns(columns),
        "lines",
    )
    splits = lines.groupBy("file", "split").agg(
        F.count("*").alias("lines"), F.max("place").alias("last")
    )
    cumulative_lines = F.sum("lines").over(Window.partitionBy("file").orderBy("split"))
    offsets = splits.select(
        "file", "split", (cumulative_lines - F.col("last")).alias("shift")
    )
    numbered = lines.join(
        prepare_build_side(offsets, MAX_BROADCAST_SPLITS), ["file", "split"]
    )
    return numbered.selectExpr("file", "place + shift AS line", "value", *columns)


def append_part_files(spark: SparkSession, folder: str, path: str) -> None:
    """Append the Spark part files in ``folder`` to the file at ``path``, in file name order.

    The starting offset is saved in ``folder``, so retrying an interrupted call appends only the remaining bytes.
    Data is streamed through a small buffer. Raises FileExistsError if a local target has a Hadoop checksum file.
    """
    filesystem, target = resolve_hadoop_path(spark, path)
    if spark._jvm.java.lang.Class.forName(
        "org.apache.hadoop.fs.ChecksumFileSystem"
    ).isInstance(filesystem):
        crc_path = filesystem.getChecksumFile(target)
        filesystem = filesystem.getRawFileSystem()
        if filesystem.exists(crc_path):
            raise FileExistsError(
                f"Hadoop cannot extend {crc_path.toString()}. Remove it, so that {path} can grow."
            )
    target_size = (
        filesystem.getFileStatus(target).getLen() if filesystem.exists(target) else 0
    )
    if not exists(spark, f"{folder}/_begins_at"):
        write_bytes(spark, f"{folder}/_begins_at", str(target_size).encode())
    bytes_to_skip = target_size - int(read_bytes(spark, f"{folder}/_begins_at"))
    pending = []
    parts = filesystem.listStatus(resolve_hadoop_path(spark, folder)[1])
    for name, part in sorted((part.getPath().getName(), part) for part in parts):
        if name.startswith("part-"):
            pending += (
                [(part.getPath(), max(bytes_to_skip, 0))]
                if max(bytes_to_skip, 0) < part.getLen()
                else []
            )
            bytes_to_skip -= part.getLen()
    if not pending:
        return
    can_append = target_size and filesystem.hasPathCapability(
        target, "fs.capability.paths.append"
    )
    if target_size and not can_append:
        # Object stores cannot append, so rewrite the object. The old one stays readable until the upload completes.
        pending.insert(0, (target, 0))
    output = filesystem.append(target) if can_append else filesystem.create(target)
    for source, offset in pending:
        stream = filesystem.open(source)
        try:
            stream.seek(offset)
            stream.transferTo(output)
        finally:
            stream.close()
    output.close()
