"""Incrementally updated model results for a set of images, identified by image key and content digest."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from artloom.operators.skew import prepare_build_side
from artloom.paintings.crops import crop_name
from artloom.paintings.detection import DETECTOR_RESULT_SCHEMA
from artloom.sources.paths import is_committed, get_next_partition_number
from artloom.sources.schemas import FACE_SCHEMA
from artloom.sources.scratch import checkpoint, new_scratch_path
from artloom.sources.tables import (
    empty_table,
    read_or_empty,
    materialize,
    ensure_parallelism,
    write_table,
)

IMAGES_PER_BATCH = 1_000_000


def content_digest() -> Column:
    """Return the SHA-256 of ``content``. Null content maps to an empty string, which no real digest can match."""
    return F.coalesce(F.sha2("content", 256), F.lit("")).alias("digest")


@dataclass(frozen=True)
class DetectorResultsTable:
    """A Parquet table of ``run_detector`` rows with crops and faces, partitioned by ``instalment`` and ``class_name``.

    Images are processed in batches, numbered by ``instalment``. Each batch is committed before the next starts, so an
    interrupted run loses at most one. ``key`` names a column of type ``key_type``. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    key: str = "image_id"
    key_type: str = "bigint"
    instalment_pictures: int = IMAGES_PER_BATCH

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, f"{self._schema}, instalment int")

    def update(
        self,
        images: DataFrame,
        digests: DataFrame,
        analyze: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Sync the table with ``images``. ``digests`` holds each image's key, ``filename`` and precomputed digest.

        Only images without stored results for the same key and content are passed to ``analyze``. Only batches
        that contain a deleted, replaced or renamed image are rewritten.
        """
        next_batch_id = get_next_partition_number(self.spark, self.path, "instalment")
        for batch_id in range(1, next_batch_id):
            if not is_committed(self.spark, f"{self.path}/instalment={batch_id}"):
                self._write(empty_table(self.spark, self._schema), batch_id)
        if next_batch_id > 1:
            stored = (
                self.read()
                .filter("coalesce(box_idx, 0) = 0")
                .select(self.key, "digest", "filename", "instalment")
            )
            incoming = digests.selectExpr(
                self.key, "digest", "filename AS new_filename", "true AS is_wanted"
            )
            joined = incoming.join(stored, [self.key, "digest"], "full").fillna(
                False, "is_wanted"
            )
            changes = checkpoint(
                joined.filter(
                    "NOT is_wanted OR instalment IS NULL OR filename != new_filename"
                )
            )
            self._revise(changes.filter("instalment IS NOT NULL"))
            digests = changes.filter("instalment IS NULL")
            images = images.join(
                prepare_build_side(digests.select(self.key)), self.key, "left_semi"
            )
        for batch_id, batch in enumerate(
            self._in_instalments(images, digests.count()), start=next_batch_id
        ):
            self._write(analyze(batch.withColumn("digest", content_digest())), batch_id)

    @property
    def _schema(self) -> str:
        image_ddl = f"{self.key} {self.key_type}, filename string, digest string, analyzed_in int"
        return f"{image_ddl}, name string, {DETECTOR_RESULT_SCHEMA}, faces array<{FACE_SCHEMA}>, face_error string"

    def _in_instalments(self, images: DataFrame, num_images: int) -> list[DataFrame]:
        """Split images into batches. Multiple batches are staged to scratch in one pass to avoid a full scan for each."""
        num_batches = math.ceil(num_images / self.instalment_pictures)
        if num_batches <= 1:
            return [images] * num_batches
        chunk_id = F.expr(
            f"monotonically_increasing_id() DIV {1 + self.instalment_pictures // 1000}"
        )
        batched = images.withColumn("turn", F.pmod(F.hash(chunk_id), num_batches))
        batched = write_table(
            batched, new_scratch_path(self.spark, "instalments"), "pictures", ["turn"]
        )
        return [
            ensure_parallelism(batched.filter(f"turn = {i}").drop("turn"), self.key)
            for i in range(num_batches)
        ]

    def _revise(self, stale: DataFrame) -> None:
        """Apply deletes and renames. An interrupted rewrite leaves the batch uncommitted, so its images are reprocessed."""
        for batch_id in stale.agg(F.collect_set("instalment")).first()[0]:
            changes = prepare_build_side(
                stale.filter(f"instalment = {batch_id}").select(
                    self.key, "is_wanted", "new_filename"
                )
            )
            stored = self.spark.read.schema(self._schema).parquet(
                f"{self.path}/instalment={batch_id}"
            )
            retained = stored.join(changes, self.key, "left").filter(
                "is_wanted IS NOT FALSE"
            )
            renamed = retained.withColumn(
                "filename", F.coalesce("new_filename", "filename")
            )
            self._write(
                materialize(renamed.withColumn("name", crop_name()), "findings"),
                batch_id,
            )

    def _write(self, results: DataFrame, batch_id: int) -> None:
        columns = StructType.fromDDL(self._schema).names
        write_table(
            results.select(columns),
            self.path,
            f"instalment={batch_id}",
            ["class_name"],
            replace=True,
        )
