"""Run tracking for jobs that refresh the tables in an output folder."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from artloom.sources.paths import exists, get_next_partition_number, write_bytes
from artloom.sources.tables import write_if_missing, write_table


@dataclass(frozen=True)
class Run:
    """A numbered job run. ``is_repeat`` is true if the previous run completed on the same input."""

    spark: SparkSession
    folder: str
    number: int
    is_repeat: bool

    @classmethod
    @contextmanager
    def on(cls, spark: SparkSession, folder: str, fingerprint: str) -> Iterator["Run"]:
        """Track a run for the given input fingerprint, writing start and finish markers under ``{folder}/runs``."""
        run_no = get_next_partition_number(spark, f"{folder}/runs", "run")
        write_bytes(spark, f"{folder}/runs/run={run_no}/started", b"")
        yield cls(
            spark,
            folder,
            run_no,
            exists(spark, f"{folder}/runs/run={run_no - 1}/finished-{fingerprint}"),
        )
        write_bytes(spark, f"{folder}/runs/run={run_no}/finished-{fingerprint}", b"")

    def has(self, name: str) -> bool:
        return exists(self.spark, f"{self.folder}/{name}")

    def publish(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a derived table and read it back. A repeat run reuses the table if it is already committed."""
        if self.is_repeat:
            return write_if_missing(df, self.folder, name, partition_by)
        return write_table(df, self.folder, name, partition_by, replace=True)
