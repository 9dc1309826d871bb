"""Read and write RFC 4180 CSV with headers, preserving commas, quotes, backslashes, surrounding spaces and newlines.

Spark reads each multiline CSV file in a single task. Files that are too large for that are split by ``csv_records``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from artloom.functions.text import sql_text
from artloom.operators.ranking import with_row_number
from artloom.sources.csv_records import split_records
from artloom.sources.paths import resolve_hadoop_path, get_save_mode

SMALLEST_SPLIT_BYTES = 16 << 20

# Spark reads a quoted empty field as null unless nullValue is set to something else. This pair of Unicode
# noncharacters does not occur in real data.
_SENTINEL_TEXT = "\ufdd0\ufdd1"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    null_values: Sequence[str] = (),
    header: Sequence[str] | None = None,
    order_column: str | None = None,
    split: bool | None = None,
) -> DataFrame:
    """Read the columns in ``schema``, matched by name against ``header`` (by default, the first file's header).

    Unquoted empty fields and fields in ``null_values`` become null. A missing column raises ValueError immediately.
    Malformed rows, invalid casts and mismatched headers fail the job that reads them, rather than silently
    corrupting the data.

    Only ``order_column`` may be missing; it is then generated as a 0-based row number, ordered by file and position.
    By default, files are split across tasks if any is oversized. ``split`` overrides this without changing the result.
    """
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    dialect = {"escape": '"', "nullValue": _SENTINEL_TEXT, "mode": "FAILFAST"}
    reader = spark.read.options(
        header=True, multiLine=True, enforceSchema=False, **dialect
    )
    header = header or reader.csv(path).columns
    missing_columns = [
        name
        for name in target_schema.names
        if name not in header and name != order_column
    ]
    if missing_columns:
        raise ValueError(
            f"The header of {path} lacks the column(s) {', '.join(missing_columns)}."
        )
    # Read all fields as strings and cast afterwards, because null markers also appear in numeric columns.
    string_schema = StructType([StructField(name, StringType()) for name in header])
    split = _has_oversized_file(spark, path) if split is None else split
    records = split_records(spark, path, header) if split else None
    if records is None:
        df = reader.schema(string_schema).csv(path)
        meta_cols = (
            "_metadata.file_path AS _file",
            "monotonically_increasing_id() AS _line",
        )
    else:
        # Wrap from_csv in a generator so each record is parsed once, however many filters reference its fields.
        parsed = F.inline(F.array(F.from_csv("value", string_schema.toDDL(), dialect)))
        df = records.select(
            F.col("file").alias("_file"), F.col("number").alias("_line"), parsed
        )
        meta_cols = ()
    if order_column in target_schema.names and order_column not in header:
        numbered = with_row_number(
            df.selectExpr("*", *meta_cols), ["_file", "_line"], order_column
        )
        df = numbered.withColumn(order_column, (F.col(order_column) - 1).cast("string"))
    nulls_sql = ", ".join(map(sql_text, null_values)) or "NULL"
    cast_template = "CAST(if(`{0}` IN ({1}), NULL, `{0}`) AS {2}) AS `{0}`"
    return df.selectExpr(
        *(
            cast_template.format(f.name, nulls_sql, f.dataType.simpleString())
            for f in target_schema
        )
    )


def write_csv(rows: DataFrame, folder: str, name: str, replace: bool = False) -> str:
    """Write ``rows`` to ``{folder}/{name}.csv`` and return the path. Fail if it exists, unless ``replace`` is set.

    The header is written even if the DataFrame is empty.
    """
    path = f"{folder}/{name}.csv"
    writer = rows.write.mode(get_save_mode(rows.sparkSession, path, replace))
    writer.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return path


def _has_oversized_file(spark: SparkSession, path: str) -> bool:
    """Return whether any file exceeds the per-task input size by enough to justify splitting."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    statuses = filesystem.globStatus(hadoop_path) or ()
    total_bytes = sum(
        filesystem.getContentSummary(status.getPath()).getLength()
        for status in statuses
    )
    setting = spark.conf.get("spark.sql.files.maxPartitionBytes")
    max_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        setting
    )
    limit = max(
        SMALLEST_SPLIT_BYTES,
        min(max_bytes, 3 * total_bytes // (2 * spark.sparkContext.defaultParallelism)),
    )
    return (
        total_bytes > limit
        and not spark.read.format("binaryFile")
        .load(path)
        .filter(f"length > {limit}")
        .isEmpty()
    )
