"""A streaming source over a folder of incoming Parquet files, with helpers to start queries on it."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from artloom.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class Feed:
    """A source that reads files in modification time order, at most ``max_batch_bytes`` per micro-batch.

    With a trigger ``interval`` such as ``"10 seconds"``, the query keeps polling. Without one, it processes the
    available files and stops, which suits scheduled jobs. In both modes it resumes from its checkpoint on restart.
    """

    folder: str
    interval: str | None = None
    max_batch_bytes: int = 8 << 30

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read the folder as a stream, using the declared schema of the input table ``table_name``."""
        reader = spark.readStream.schema(SCHEMAS[table_name])
        return reader.options(
            maxBytesPerTrigger=self.max_batch_bytes, recursiveFileLookup=True
        ).parquet(self.folder)

    def append_to(
        self, stream: DataFrame, output_folder: str, table_name: str
    ) -> StreamingQuery:
        """Start appending ``stream`` to the Parquet table ``{output_folder}/{table_name}``, each row exactly once."""
        writer = stream.writeStream.format("parquet").option(
            "path", f"{output_folder}/{table_name}"
        )
        return self._start(writer, output_folder)

    def for_each_batch(
        self,
        stream: DataFrame,
        output_folder: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start passing micro-batches to ``process_batch``. The last batch may be replayed after a crash."""
        return self._start(
            stream.writeStream.foreachBatch(process_batch), output_folder
        )

    def _start(self, writer: DataStreamWriter, output_folder: str) -> StreamingQuery:
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{output_folder}/checkpoint")
            .trigger(**trigger_options)
            .start()
        )
