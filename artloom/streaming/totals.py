"""Streaming aggregations that maintain running totals per artist, per author and class, and per day."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from artloom.catalog.reconciliation import count_links_by_artist, map_filenames_to_works
from artloom.catalog.tables import Catalog
from artloom.functions.numbers import to_utc_date
from artloom.operators.skew import prepare_build_side
from artloom.paintings.authors import paintings_with_author
from artloom.sources.paths import is_committed
from artloom.sources.tables import (
    content_fingerprint,
    empty_table,
    write_if_missing,
    write_table,
)
from artloom.streaming.feeds import Feed
from artloom.streaming.routing import QUESTION, route

LATE_AFTER_SECONDS = 60


@dataclass(frozen=True)
class RunningTotals:
    """An aggregate table updated by each micro-batch. Measures are summed unless ``merge`` names another function.

    Each batch writes only its partial aggregates to the next slot of a ring buffer, and the slots are merged on read.
    Every ``compact_every``-th batch also compacts all earlier aggregates into its slot. A replayed batch overwrites its
    own slot, so writes are idempotent, and readers never see a partially written table.
    """

    schema: str
    keys: Sequence[str]
    merge: Mapping[str, str] = field(default_factory=dict)
    compact_every: int = 32

    def read(self, spark: SparkSession, output_folder: str) -> DataFrame:
        """Return the totals as of the last committed batch."""
        slot_paths = (
            f"{output_folder}/{self._slot(batch_id)}"
            for batch_id in range(2 * self.compact_every)
        )
        committed_paths = [path for path in slot_paths if is_committed(spark, path)]
        if not committed_paths:
            return empty_table(spark, self.schema)
        partials = spark.read.schema(f"{self.schema}, period bigint").parquet(
            *committed_paths
        )
        return self._merged(
            partials.filter(F.col("period") == partials.agg(F.max("period")).scalar())
        )

    def add(
        self,
        spark: SparkSession,
        output_folder: str,
        partials: DataFrame,
        batch_id: int,
    ) -> None:
        period, offset = divmod(batch_id, self.compact_every)
        if period and not offset:
            previous_paths = (
                f"{output_folder}/{self._slot(batch_id - 1 - lag)}"
                for lag in range(self.compact_every)
            )
            partials = partials.unionByName(
                spark.read.schema(self.schema).parquet(*previous_paths)
            )
        slot_totals = self._merged(partials).withColumn(
            "period", F.lit(period).cast("bigint")
        )
        write_table(slot_totals, output_folder, self._slot(batch_id), replace=True)

    def _slot(self, batch_id: int) -> str:
        return f"totals/slot-{batch_id % (2 * self.compact_every)}"

    def _merged(self, partials: DataFrame) -> DataFrame:
        measures = [
            name
            for name in StructType.fromDDL(self.schema).names
            if name not in self.keys
        ]
        agg_exprs = (
            F.expr(f"{self.merge.get(name, 'sum')}({name}) AS {name}")
            for name in measures
        )
        return partials.groupBy(*self.keys).agg(*agg_exprs)


ARTIST_TOTALS = RunningTotals(
    "name string, images bigint, last_file_at timestamp",
    ["name"],
    {"last_file_at": "max"},
)
OBJECT_TOTALS = RunningTotals(
    "author string, class_name string, boxes bigint, paintings bigint",
    ["author", "class_name"],
)
DAILY_TOTALS = RunningTotals(
    "day date, messages bigint, chats bigint, questions bigint, late bigint", ["day"]
)


def start_artist_totals(
    spark: SparkSession, source: Feed, catalog: Catalog, output_folder: str
) -> StreamingQuery:
    """Keep ``ARTIST_TOTALS`` in sync with ``images_per_artist``, assuming each downloaded file is reported once.

    The catalog is joined and pre-aggregated into two narrow Parquet lookup tables, rewritten at startup only if it has
    changed. Batches that are small enough are broadcast, so the lookup tables are scanned without a shuffle.
    """
    lookup_folder = f"{output_folder}/lookups/{content_fingerprint(*catalog.by_table_name().values())}"
    works = write_if_missing(
        map_filenames_to_works(catalog.images), lookup_folder, "works"
    )
    artist_links = write_if_missing(
        count_links_by_artist(catalog), lookup_folder, "credits"
    )

    def update_totals(batch: DataFrame, batch_id: int) -> None:
        matched = works.join(
            prepare_build_side(batch.selectExpr("path AS filename", "modified_at")),
            "filename",
        )
        per_work = matched.groupBy("objectid").agg(
            F.count("*").alias("files"), F.max("modified_at").alias("latest")
        )
        with_artist = artist_links.join(prepare_build_side(per_work), "objectid")
        partials = with_artist.selectExpr(
            "name", "files * links AS images", "latest AS last_file_at"
        )
        ARTIST_TOTALS.add(spark, output_folder, partials, batch_id)

    return source.for_each_batch(
        source.read(spark, "image_files").drop("content"), output_folder, update_totals
    )


def start_object_totals(
    spark: SparkSession, source: Feed, paintings: DataFrame, output_folder: str
) -> StreamingQuery:
    """Maintain ``OBJECT_TOTALS``: counts of bounding boxes and distinct paintings per author and class.

    Each detection is exploded into two events, one for the box and one for the (painting, class) pair. Events are
    deduplicated, so both counts are additive even with late or duplicate deliveries. Batches are joined to a narrow
    Parquet lookup table of painting authors, rewritten at startup only if they have changed.
    """
    author_map = paintings_with_author(paintings).select("image_id", "author")
    authors = write_if_missing(
        author_map,
        f"{output_folder}/lookups/{content_fingerprint(author_map)}",
        "authors",
    )

    def update_totals(batch: DataFrame, batch_id: int) -> None:
        per_painting = batch.groupBy("image_id", "class_name").agg(
            F.expr("count(box_idx) AS boxes"),
            F.expr("count_if(box_idx IS NULL) AS paintings"),
        )
        partials = authors.join(prepare_build_side(per_painting), "image_id").drop(
            "image_id"
        )
        OBJECT_TOTALS.add(spark, output_folder, partials, batch_id)

    detections = source.read(spark, "detections")
    events = detections.selectExpr(
        "image_id", "class_name", "explode(array(box_idx, NULL)) AS box_idx"
    )
    return source.for_each_batch(events.dropDuplicates(), output_folder, update_totals)


def start_daily_totals(
    spark: SparkSession, source: Feed, output_folder: str
) -> StreamingQuery:
    """Maintain ``DAILY_TOTALS``: counts of messages, chats, questions and late arrivals per UTC send date.

    Each message is exploded into two events, one for the message and one for the (day, chat) pair, and events are
    deduplicated. There is no watermark, so a message that arrives days late still updates the totals for its send date.
    """

    def update_totals(batch: DataFrame, batch_id: int) -> None:
        partials = batch.groupBy("day").agg(
            F.expr("count(turn) AS messages"),
            F.expr("count_if(turn IS NULL) AS chats"),
            F.expr("count_if(turn IS NOT NULL AND is_question) AS questions"),
            F.expr("count_if(turn IS NOT NULL AND is_late) AS late"),
        )
        DAILY_TOTALS.add(spark, output_folder, partials, batch_id)

    events = source.read(spark, "chat_messages").select(
        to_utc_date("sent_at").alias("day"),
        "conv_id",
        F.expr("explode(array(turn, NULL)) AS turn"),
        (route() == QUESTION).alias("is_question"),
        F.expr(
            f"unix_micros(received_at) - unix_micros(sent_at) > {LATE_AFTER_SECONDS * 1_000_000} AS is_late"
        ),
    )
    return source.for_each_batch(
        events.dropDuplicates(["day", "conv_id", "turn"]), output_folder, update_totals
    )
