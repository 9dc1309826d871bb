"""State for the chat streams: an append-only history table written by each micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from artloom.operators.ranking import top_rows_per_group
from artloom.operators.skew import prepare_build_side
from artloom.sources.paths import is_committed
from artloom.sources.scratch import checkpoint
from artloom.sources.tables import empty_table, read_or_empty, write_table
from artloom.streaming.feeds import Feed


@dataclass(frozen=True)
class ChatTable:
    """A Parquet table with ``conv_id`` and ``turn``, and one partition per micro-batch, immutable once committed.

    It is both the stream's output and its state, so the two stay consistent and new messages never rewrite history.
    """

    name: str
    schema: str

    def read(self, spark: SparkSession, output_folder: str) -> DataFrame:
        """Read the table, including the ``batch`` partition column."""
        return read_or_empty(
            spark, f"{output_folder}/{self.name}", f"{self.schema}, batch bigint"
        )

    def follow(
        self,
        source: Feed,
        messages: DataFrame,
        output_folder: str,
        respond: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> StreamingQuery:
        """Start a query that appends ``respond(new_messages, history)`` for each micro-batch of ``messages``.

        ``new_messages`` holds the batch's deduplicated messages that are not yet stored. ``history`` holds the stored
        rows of its chats, read without a shuffle if the batch is small enough to broadcast. A committed batch that is
        replayed after a crash is skipped without calling any model.
        """

        def append_batch(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            partition = f"{self.name}/batch={batch_id}"
            if is_committed(spark, f"{output_folder}/{partition}"):
                return
            new_messages = top_rows_per_group(
                batch, ["conv_id", "turn"], batch.columns, 1
            ).drop("rank")
            history = empty_table(spark, f"{self.schema}, batch bigint")
            if batch_id:
                stored = self.read(spark, output_folder).filter(
                    F.col("batch") < batch_id
                )
                history = stored.join(
                    prepare_build_side(batch.select("conv_id").distinct()),
                    "conv_id",
                    "left_semi",
                )
                new_messages = checkpoint(
                    new_messages.join(history, ["conv_id", "turn"], "left_anti")
                )
            write_table(
                respond(new_messages, history).hint("rebalance", "conv_id"),
                output_folder,
                partition,
                replace=True,
            )

        return source.for_each_batch(messages, output_folder, append_batch)
