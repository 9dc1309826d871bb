"""The output folder shared by all download sessions.

``fetches/session=N``  Parquet: every attempt, with the response body if it succeeded. This is both the image store
                       and the attempt log, so an image and its log entry are written atomically.
``log/session=N``      Parquet: the session's heading and filters.
``download_log.txt``   A human-readable copy of the log. Each session appends its heading and one line per attempt.
``manifest.csv``       Image metadata for the latest session.

The image store is append-only, and each filename resolves to its latest stored version. Replacing an image therefore
rewrites no other image, and a failed attempt cannot corrupt existing data. Sessions must not run concurrently.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from artloom.catalog.fetching import (
    OUTCOME_SCHEMA,
    Fetcher,
    FetchLimits,
    fetch_urls,
    log_line,
)
from artloom.catalog.selection import MANIFEST_COLUMNS, Selection
from artloom.operators.skew import prepare_build_side
from artloom.operators.tasks import Loader
from artloom.sources.csv_files import read_csv, write_csv
from artloom.sources.paths import (
    exists,
    is_committed,
    get_next_partition_number,
    write_bytes,
)
from artloom.sources.tables import read_or_empty, run_concurrently, get_writer
from artloom.sources.text_files import append_part_files

TEXT_LOG_FILENAME = "download_log.txt"
# The first log line of every session, and the separator written above and below the heading in the text log.
SESSION_HEADING = "New Download Session Started"
HEADING_SEPARATOR = "=" * 60

_MANIFEST_SCHEMA = ", ".join(f"{name} string" for name in MANIFEST_COLUMNS)
_FETCH_SCHEMA = f"{_MANIFEST_SCHEMA}, url string, {OUTCOME_SCHEMA}"


@dataclass(frozen=True)
class DownloadFolder:
    spark: SparkSession
    path: str

    def has_sessions(self) -> bool:
        return exists(self.spark, f"{self.path}/fetches")

    def fetch(
        self,
        plan: DataFrame,
        selection: Selection,
        load_fetcher: Loader[Fetcher],
        limits: FetchLimits = FetchLimits(),
    ) -> DataFrame:
        """Fetch the rows of ``plan_download`` as a new session, store and log them, and return the stored attempts."""
        session = self._next_session()
        heading = self.spark.range(1, numPartitions=1).select(
            F.lit("\n".join([SESSION_HEADING, *selection.describe()])).alias("log_line")
        )
        heading.write.parquet(f"{self.path}/log/session={session}")
        fetch_urls(plan, f"{self.path}/fetches/session={session}", load_fetcher, limits)
        return self.spark.read.schema(_FETCH_SCHEMA).parquet(
            f"{self.path}/fetches/session={session}"
        )

    def adopt(self, files: DataFrame) -> None:
        """Import external files (``path``, ``modified_at``, ``content``) into the store unchanged."""
        imported = files.selectExpr(
            "path AS filename", "'ADOPTED' AS status", "content", "modified_at"
        )
        get_writer(imported).parquet(
            f"{self.path}/fetches/session={self._next_session()}"
        )

    def files(self) -> DataFrame:
        """Return ``path``, ``modified_at`` and ``content`` for the latest version of each stored file."""
        versions = self._versions()
        version_stats = versions.groupBy("path").agg(
            F.max("session").alias("newest"), F.count("*").alias("versions")
        )
        joined = versions.join(
            prepare_build_side(version_stats.filter("versions > 1")), "path", "left"
        )
        return joined.filter("newest IS NULL OR session = newest").select(
            "path", "modified_at", "content"
        )

    def listing(self, **extractors: Callable[[str], Column]) -> DataFrame:
        """Return each stored file's ``path`` and ``modified_at``, plus one column per extractor applied to its content.

        Extractors run during the scan, so image content is never shuffled. Without extractors, it is not read at all.
        """
        metadata = F.struct(
            "modified_at",
            *(extract("content").alias(name) for name, extract in extractors.items()),
        )
        versions = self._versions().select("path", "session", metadata.alias("file"))
        return (
            versions.groupBy("path")
            .agg(F.max_by("file", "session").alias("file"))
            .select("path", "file.*")
        )

    def log(self) -> DataFrame:
        """Return the log entries of all sessions. A session's heading and filters form one entry with a null ``uuid``."""
        attempts = (
            self._fetches()
            .filter("status != 'ADOPTED'")
            .withColumn("log_line", log_line())
        )
        entries = attempts.select(
            "uuid",
            "filename",
            "url",
            "status",
            "http_code",
            "error",
            "log_line",
            "session",
        )
        headings = read_or_empty(
            self.spark, f"{self.path}/log", "log_line string, session int"
        )
        return entries.unionByName(headings, allowMissingColumns=True)

    def update_text_log(self) -> None:
        """Append missing sessions to the text log, including interrupted ones. Existing lines are left unchanged.

        Lines are rendered in parallel. A session with filters but no attempts appends nothing.
        """
        for session in range(1, self._next_session()):
            log_path = f"{self.path}/log/session={session}"
            if is_committed(self.spark, log_path) and not exists(
                self.spark, f"{log_path}/_appended"
            ):
                if not is_committed(self.spark, f"{log_path}/_text"):
                    self._text_of(session).write.mode("overwrite").text(
                        f"{log_path}/_text", lineSep="\n"
                    )
                append_part_files(
                    self.spark, f"{log_path}/_text", f"{self.path}/{TEXT_LOG_FILENAME}"
                )
                write_bytes(self.spark, f"{log_path}/_appended", b"")

    def manifest(self) -> DataFrame:
        return read_csv(
            self.spark,
            f"{self.path}/manifest.csv",
            _MANIFEST_SCHEMA,
            header=MANIFEST_COLUMNS,
        )

    def replace_manifest(self, images: DataFrame) -> None:
        write_csv(images.select(*MANIFEST_COLUMNS), self.path, "manifest", replace=True)

    def close_session(self, images: DataFrame) -> None:
        """Update the text log and overwrite the manifest with ``images``."""
        run_concurrently(
            self.spark, self.update_text_log, lambda: self.replace_manifest(images)
        )

    def history(self) -> DataFrame:
        """Return each attempted image's total ``attempts`` across sessions, ``last_status`` and ``in_manifest`` flag."""
        attempts_by_image = (
            self.log().filter("uuid IS NOT NULL").groupBy("uuid", "filename")
        )
        outcomes = attempts_by_image.agg(
            F.count("*").alias("attempts"),
            F.max_by("status", "session").alias("last_status"),
        )
        manifest_ids = self.manifest().selectExpr("uuid", "true AS in_manifest")
        return outcomes.join(manifest_ids, "uuid", "left").fillna(
            {"in_manifest": False}
        )

    def _next_session(self) -> int:
        return max(
            get_next_partition_number(self.spark, f"{self.path}/{table}", "session")
            for table in ("fetches", "log")
        )

    def _text_of(self, session: int) -> DataFrame:
        """Render a session's text log. The heading is the first partition, so it is written to the first part file."""
        attempts = read_or_empty(
            self.spark, f"{self.path}/fetches/session={session}", _FETCH_SCHEMA
        )
        heading = self.spark.read.schema("log_line string").parquet(
            f"{self.path}/log/session={session}"
        )
        if not attempts.inputFiles():
            heading = heading.filter(F.col("log_line") == SESSION_HEADING)
        formatted_heading = heading.select(
            F.concat_ws(
                "\n", F.lit(HEADING_SEPARATOR), "log_line", F.lit(HEADING_SEPARATOR)
            )
        )
        return formatted_heading.union(
            attempts.select(F.regexp_replace(log_line(), r"[\r\n]", ""))
        )

    def _fetches(self) -> DataFrame:
        return read_or_empty(
            self.spark, f"{self.path}/fetches", f"{_FETCH_SCHEMA}, session int"
        )

    def _versions(self) -> DataFrame:
        return (
            self._fetches()
            .filter("status IN ('SUCCESS', 'ADOPTED')")
            .withColumnRenamed("filename", "path")
        )
