"""Parse text download logs, written by the download job or other tools, into DataFrames."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from artloom.catalog.download_folder import SESSION_HEADING
from artloom.operators.skew import prepare_build_side, skew_join
from artloom.operators.summaries import with_group_stats
from artloom.sources.tables import materialize
from artloom.sources.text_files import MAX_BROADCAST_SPLITS, read_numbered_lines

ALLOWED_LABEL = "Allowed classifications: "

_LINES_PER_CHUNK = 100_000
# Any line with this prefix is an attempt, so the status and filename can be extracted without matching the rest.
_ATTEMPT_PREFIX_PATTERN = (
    r"(?s)\A(SUCCESS|ERROR|FAILURE)(?: \(HTTP (\d+)\))?: (.*?) \| URL: "
)
_ATTEMPT_PATTERN = rf"{_ATTEMPT_PREFIX_PATTERN}(.*?)(?: \| Exception: (.*))?\z"


def read_attempts(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per attempt line in a log file, or in a folder of part files ordered by name.

    ``session_no`` is the number of session headings before the line, and ``allowed`` is that session's list of
    classifications, if any. ``ever_fetched`` is true if any line reports a success for the filename.
    """
    status, http_code, filename = (
        F.regexp_extract("value", _ATTEMPT_PREFIX_PATTERN, group) for group in (1, 2, 3)
    )
    url, error = (
        F.regexp_extract("value", _ATTEMPT_PATTERN, group) for group in (4, 5)
    )
    lines = _parse_with_session_numbers(
        spark.read.text(path),
        allowed=F.when(
            F.col("value").startswith(ALLOWED_LABEL),
            F.substr("value", F.lit(len(ALLOWED_LABEL) + 1)),
        ),
        filename=filename,
        url=url,
        status=status,
        http_code=F.when(status == "SUCCESS", 200).when(
            status == "FAILURE", http_code.try_cast("int")
        ),
        error=F.when(status == "ERROR", error),
    )
    first_allowed = F.min_by("allowed", F.struct("split", "place")).alias("allowed")
    session_filters = (
        lines.filter("allowed IS NOT NULL").groupBy("session_no").agg(first_allowed)
    )

    attempts = lines.filter("status != ''").drop("allowed")
    attempts = with_group_stats(
        attempts, ["filename"], F.expr("bool_or(status = 'SUCCESS') AS ever_fetched")
    )
    return skew_join(attempts, session_filters, "session_no", "left").select(
        "session_no",
        "allowed",
        "filename",
        "url",
        "status",
        "http_code",
        "error",
        "ever_fetched",
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return every ``line`` of a log file with its 1-based ``line_no``, ``session_no`` and ``heading_no``.

    A session starts at the separator above its heading. ``heading_no`` counts from there and is 0 for attempts. Each
    session is exploded into the fixed-size chunks of lines it overlaps, so the range join can run as an equi-join.
    """
    value = F.col("value")
    line_window = Window.partitionBy("file").orderBy("line")
    lines = read_numbered_lines(
        spark,
        path,
        is_heading=value == SESSION_HEADING,
        is_attempt=value.rlike(_ATTEMPT_PATTERN),
    )
    session_end = F.coalesce(
        F.lead("line").over(line_window) - 2, lines.agg(F.max("line")).scalar()
    )
    sessions = lines.filter("is_heading").select(
        F.row_number().over(line_window), F.col("line") - 1, session_end
    )
    chunks_expr = f"explode(sequence(first DIV {_LINES_PER_CHUNK}, last DIV {_LINES_PER_CHUNK})) AS stretch"
    sessions = prepare_build_side(
        sessions.toDF("session_no", "first", "last").selectExpr("*", chunks_expr)
    )
    join_condition = F.expr(
        f"line DIV {_LINES_PER_CHUNK} = stretch AND line BETWEEN first AND last"
    )
    return lines.join(sessions, join_condition, "left").selectExpr(
        "line AS line_no",
        "coalesce(session_no, 0) AS session_no",
        "int(if(is_attempt OR first IS NULL, 0, line - first + 1)) AS heading_no",
        "value AS line",
    )


def _parse_with_session_numbers(raw_lines: DataFrame, **fields: Column) -> DataFrame:
    """Return each line's ``session_no`` and ``fields``. The text is parsed once and materialized in the scratch folder.

    The session number is a running count of headings within each file split, offset by the total of all earlier splits.
    """
    split = F.struct("_metadata.file_path", "_metadata.file_block_start").alias("split")
    lines = raw_lines.select(
        "value", split, F.monotonically_increasing_id().alias("place")
    )
    split_window = Window.partitionBy("split").orderBy("place")
    heading_count = F.count_if(F.col("value") == SESSION_HEADING).over(split_window)
    is_last = F.lead("place").over(split_window).isNull()
    with_counts = lines.withColumns({"own": heading_count, "is_last": is_last})
    with_counts = materialize(
        with_counts.withColumns(fields).drop("value"), "download-log"
    )
    offset = (F.sum("own").over(Window.orderBy("split")) - F.col("own")).alias(
        "earlier"
    )
    split_offsets = prepare_build_side(
        with_counts.filter("is_last").select("split", offset), MAX_BROADCAST_SPLITS
    )
    return with_counts.join(split_offsets, "split").selectExpr(
        "split", "place", "int(earlier + own) AS session_no", *fields
    )
