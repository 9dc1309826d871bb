"""Upsert a stream of uploads into a vector collection: each source's latest version supersedes its older chunks.

The collection is a Parquet table, hash-partitioned by source. Besides its chunks, each version has a marker row with
a null ``chunk_idx``, whose ``replaces`` column identifies the superseded version. Readers filter out superseded
versions, so micro-batches are append-only. When a run ends, the affected partitions are rewritten to purge them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from artloom.operators.ranking import top_rows_per_group
from artloom.operators.skew import prepare_build_side
from artloom.operators.tasks import Loader, task_count
from artloom.retrieval.collection import (
    CHUNKS_TABLE,
    VERSIONED_MARKER,
    exclude_superseded,
)
from artloom.retrieval.documents import CHUNK_OVERLAP, CHUNK_SIZE, chunk_documents
from artloom.retrieval.embedding import Encoder, embed_texts
from artloom.sources.paths import (
    exists,
    resolve_hadoop_path,
    is_committed,
    get_next_partition_number,
    write_bytes,
)
from artloom.sources.scratch import checkpoint
from artloom.sources.tables import register_job_parameters, read_or_empty, write_table
from artloom.streaming.feeds import Feed

BUCKETS = 256

_REWRITES = f"{CHUNKS_TABLE}.rewrites"
_STORED = (
    "source string, chunk_idx int, doc_id bigint, text string, embedding array<float>, added_at timestamp, "
    "replaces bigint, bucket int"
)


def follow_uploads(
    spark: SparkSession,
    uploads: Feed,
    folder: str,
    load_encoder: Loader[Encoder],
    **options: int,
) -> DataFrame:
    """Run ``start_collection_updates`` to completion, purge superseded versions and return the current chunks."""
    start_collection_updates(
        spark, uploads, folder, load_encoder, **options
    ).awaitTermination()
    purge_superseded(spark, folder)
    return read_current_chunks(spark, folder)


def start_collection_updates(
    spark: SparkSession,
    uploads: Feed,
    folder: str,
    load_encoder: Loader[Encoder],
    buckets: int = BUCKETS,
    chunk_size: int = CHUNK_SIZE,
    chunk_overlap: int = CHUNK_OVERLAP,
    drop_every: int = 100,
) -> StreamingQuery:
    """Start upserting uploads into the collection in ``folder``. Versions are ordered by ``added_at``, then ``doc_id``.

    ``purge_superseded`` runs every ``drop_every`` micro-batches, so long-running streams are also cleaned up. Choose
    ``buckets`` so that each partition holds a few hundred megabytes; it cannot be changed later.
    """
    register_job_parameters(spark, folder, buckets=buckets)
    if not exists(spark, f"{folder}/{VERSIONED_MARKER}"):
        write_bytes(spark, f"{folder}/{VERSIONED_MARKER}", b"")
    _finish_rewrite(spark, folder)

    def append_new_versions(batch: DataFrame, batch_id: int) -> None:
        """Append one file per bucket, so each version is written atomically and replaying a batch is idempotent."""
        updates = checkpoint(
            _select_newer_versions(batch, _stored(spark, folder)).repartition(
                task_count(batch), "source"
            )
        )
        chunks = embed_texts(
            chunk_documents(updates.drop("replaces"), chunk_size, chunk_overlap),
            load_encoder,
        )
        new_rows = chunks.unionByName(updates.drop("text"), allowMissingColumns=True)
        new_rows = new_rows.withColumn(
            "bucket", F.pmod(F.hash("source"), buckets)
        ).repartition("bucket")
        new_rows.write.parquet(
            f"{folder}/{CHUNKS_TABLE}", "append", partitionBy="bucket"
        )
        if (batch_id + 1) % drop_every == 0:
            purge_superseded(spark, folder)

    return uploads.for_each_batch(
        uploads.read(spark, "articles"), folder, append_new_versions
    )


def purge_superseded(spark: SparkSession, folder: str) -> None:
    """Remove superseded versions by rewriting their partitions. No stream may append concurrently.

    Spark deletes a partition before moving its replacement in, so the rows are first staged next to the collection.
    After a crash, the next call or stream recovers from the staged copy and leaves it in ``chunks.rewrites``.
    """
    staging_folder = _finish_rewrite(spark, folder)
    stored = _stored(spark, folder)
    stale_buckets = (
        stored.filter("replaces IS NOT NULL").agg(F.collect_set("bucket")).first()[0]
    )
    if stale_buckets:
        current_rows = exclude_superseded(
            stored.filter(F.col("bucket").isin(stale_buckets))
        ).drop("replaces")
        write_table(current_rows, staging_folder, "rows")
        _finish_rewrite(spark, folder)
        filesystem, staged_path = resolve_hadoop_path(spark, f"{staging_folder}/rows")
        filesystem.delete(staged_path, True)


def read_current_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``source``, ``chunk_idx``, ``doc_id``, ``text`` and ``embedding`` for each source's current version."""
    current_rows = exclude_superseded(_stored(spark, folder))
    return current_rows.filter("chunk_idx IS NOT NULL").drop(
        "added_at", "replaces", "bucket"
    )


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return read_or_empty(spark, f"{folder}/{CHUNKS_TABLE}", _STORED)


def _finish_rewrite(spark: SparkSession, folder: str) -> str:
    """Apply the latest staged rewrite if it is committed and still pending. Return the next staging folder."""
    next_number = get_next_partition_number(spark, f"{folder}/{_REWRITES}", "number")
    latest_path, next_path = (
        f"{folder}/{_REWRITES}/number={number}"
        for number in (next_number - 1, next_number)
    )
    if not exists(spark, f"{latest_path}/done") and is_committed(
        spark, f"{latest_path}/rows"
    ):
        _overwrite_buckets(spark.read.parquet(f"{latest_path}/rows"), folder)
        write_bytes(spark, f"{latest_path}/done", b"")
    return next_path


def _overwrite_buckets(rows: DataFrame, folder: str) -> None:
    writer = rows.hint("rebalance", "bucket").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(f"{folder}/{CHUNKS_TABLE}", "overwrite", partitionBy="bucket")


def _select_newer_versions(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Select each source's latest upload if newer than the stored version, whose ``doc_id`` goes in ``replaces``."""
    latest = top_rows_per_group(
        incoming, ["source"], [F.desc("added_at"), F.desc("doc_id")], 1
    )
    existing = stored.filter("chunk_idx IS NULL").join(
        prepare_build_side(incoming.select("source")), "source", "left_semi"
    )
    existing = existing.groupBy("source").agg(
        F.expr("max((added_at, doc_id)) AS current")
    )
    updates = latest.join(existing, "source", "left").filter(
        "current IS NULL OR (added_at, doc_id) > current"
    )
    return updates.select(*incoming.columns, F.col("current.doc_id").alias("replaces"))
