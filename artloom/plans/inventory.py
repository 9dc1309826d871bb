"""Inventory job: run a detector with an arbitrary vocabulary on an archive and aggregate detections by class."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artloom.functions.text import string_array
from artloom.media.ppm import PPM, ImageCodec
from artloom.operators.ranking import top_rows
from artloom.operators.summaries import with_global_stats
from artloom.operators.tasks import Loader
from artloom.paintings.detection import (
    Detector,
    select_boxes,
    get_image_status,
    run_detector,
)
from artloom.paintings.features import class_count_matrix
from artloom.sources.tables import write_table, write_tables


def build_inventory(
    archive: DataFrame,
    output_folder: str,
    load_detector: Loader[Detector],
    classes: Sequence[str],
    codec: ImageCodec = PPM,
) -> DataFrame:
    """Write ``detections``, ``paintings`` with per-class counts, and ``inventory``. Return the inventory.

    ``classes`` lists the detector's class names in id order. The inventory has one row per class, ranked by ``boxes``,
    with the number of ``paintings`` containing it, their ``pct`` of all paintings (including failures), and
    ``max_per_painting``.
    """
    detector_results = run_detector(
        archive, load_detector, codec=codec, classes=classes
    )
    detector_results = write_table(detector_results, output_folder, "findings")
    metadata = archive.drop("content").join(
        get_image_status(detector_results).drop("boxes").hint("merge"), "image_id"
    )
    boxes = select_boxes(detector_results)
    tables = write_tables(
        output_folder,
        detections=boxes,
        paintings=class_count_matrix(metadata, boxes, classes),
    )

    per_painting = tables["detections"].groupBy("class_id", "image_id").count()
    per_class = per_painting.groupBy("class_id").agg(
        F.sum("count").alias("boxes"),
        F.count("*").alias("paintings"),
        F.max("count").alias("max_per_painting"),
    )
    vocabulary = archive.sparkSession.range(len(classes)).select(
        F.col("id").alias("class_id"),
        F.get(string_array(classes), F.col("id").cast("int")).alias("class_name"),
    )
    class_stats = vocabulary.join(per_class, "class_id", "left").fillna(0)
    class_stats = with_global_stats(
        class_stats, tables["paintings"].selectExpr("count(*) AS archived")
    )
    class_stats = class_stats.withColumn(
        "pct", F.expr("try_divide(100D * paintings, archived)")
    )
    class_stats = class_stats.select(
        "class_id", "class_name", "boxes", "paintings", "pct", "max_per_painting"
    )
    return write_table(
        top_rows(class_stats, [F.desc("boxes"), "class_id"], len(classes)),
        output_folder,
        "inventory",
    )
