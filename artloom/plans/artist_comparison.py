"""Artist comparison job: analyse downloaded images and compare catalog artists by the people they depict."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from artloom.catalog.download_folder import DownloadFolder
from artloom.catalog.tables import (
    IMAGE_SUFFIX,
    Catalog,
    artist_links,
    deduplicate_images,
    read_catalog_csv,
)
from artloom.faces.analysis import FaceModel
from artloom.faces.flatten import WOMAN, flatten_faces
from artloom.media.ppm import PPM, ImageCodec
from artloom.operators.skew import prepare_build_side, skew_join
from artloom.operators.tasks import Loader, status_from_error
from artloom.paintings.detection import PERSON, Detector, select_boxes
from artloom.paintings.features import DETECTOR_CLASSES
from artloom.paintings.findings import DetectorResultsTable, content_digest
from artloom.plans.picture_analysis import ImageModels
from artloom.sources.loose_files import list_files, read_files
from artloom.sources.runs import Run
from artloom.sources.tables import (
    register_job_parameters,
    content_fingerprint,
    materialize,
    run_concurrently,
    ensure_parallelism,
    write_table,
)


def compare_downloaded_artists(
    spark: SparkSession,
    download_folder: str,
    catalog_folder: str,
    output_folder: str,
    load_detector: Loader[Detector],
    load_face_model: Loader[FaceModel],
    classes: Sequence[str] = DETECTOR_CLASSES,
    codec: ImageCodec = PPM,
) -> DataFrame:
    """Analyse every downloaded catalog image, then write and return the artist comparison.

    ``download_folder`` is the output of the download job or any folder of image files. Inference runs once per image,
    regardless of how many artists it has. Later runs on the same ``output_folder`` process only new or changed images.

    Output tables:

    ``crops``       results of both models with the image crops, keyed by ``uuid`` like the next three tables
    ``pictures``    status and counts per image
    ``detections``  one row per bounding box
    ``faces``       one row per face
    ``artists``     see ``compare_artists``
    """
    register_job_parameters(spark, output_folder, classes=list(classes), key="uuid")
    catalog = read_catalog_csv(
        spark, catalog_folder, ["images", "constituents", "links"]
    )
    files = _read_image_files(spark, download_folder)
    catalog_images = deduplicate_images(catalog.images).selectExpr(
        "uuid", "objectid", "true AS is_known"
    )
    downloads = materialize(
        files.select("uuid", "filename", content_digest()).join(
            catalog_images, "uuid", "left"
        ),
        "downloads",
    )
    matched = downloads.filter("is_known")
    unmatched = downloads.filter("is_known IS NULL").select("uuid")
    with Run.on(spark, output_folder, content_fingerprint(matched)) as run:
        results_table = DetectorResultsTable(
            spark, f"{output_folder}/crops", "uuid", "string"
        )
        analyze = partial(
            ImageModels(load_detector, load_face_model, classes, codec).findings,
            key="uuid",
            run=run,
        )
        # Usually few files are missing from the catalog, so the anti join does not need to shuffle image content.
        results_table.update(
            files.join(prepare_build_side(unmatched), "uuid", "left_anti"),
            matched,
            analyze,
        )

        model_results = results_table.read()
        image_stats, _, _ = run_concurrently(
            spark,
            partial(run.publish, _aggregate_by_image(model_results), "pictures"),
            partial(run.publish, select_boxes(model_results, "uuid"), "detections"),
            partial(
                run.publish,
                flatten_faces(model_results, keys=("uuid", "box_idx")),
                "faces",
            ),
        )
        comparison = compare_artists(
            image_stats.join(matched.select("uuid", "objectid"), "uuid"), catalog
        )
        return write_table(comparison, output_folder, "artists", replace=True)


def compare_artists(image_stats: DataFrame, catalog: Catalog) -> DataFrame:
    """Aggregate per-image counts for each catalog constituent credited as an artist, joining on ``objectid``.

    Each image counts once per artist, even if its link is duplicated or its analysis failed. Artists with the same name
    are not merged. The percentages of women and happy faces and the mean age are null when there are no faces. Images
    are pre-aggregated per work before the join to avoid skew from works with many images or artists with many works.
    """
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("objects", "faces", "women", "happy", "years", "aged")
    ]
    per_work = image_stats.groupBy("objectid").agg(
        F.expr("count(*) AS pictures"),
        F.expr("count_if(status = 'failed') AS failed"),
        F.expr("count_if(persons > 0) AS peopled"),
        *sum_exprs,
    )
    artist_credits = (
        artist_links(catalog.links).select("objectid", "constituentid").distinct()
    )
    per_artist = skew_join(artist_credits, per_work, "objectid").groupBy(
        "constituentid"
    )
    per_artist = per_artist.agg(
        *(F.sum(name).alias(name) for name in ("pictures", "failed", "peopled")),
        *sum_exprs,
    )
    return per_artist.join(catalog.constituents, "constituentid").selectExpr(
        "constituentid",
        "preferreddisplayname AS name",
        "pictures",
        "failed",
        "100 * peopled / pictures AS peopled_pct",
        "objects / pictures AS mean_objects",
        "faces",
        "try_divide(100 * women, faces) AS women_pct",
        "try_divide(100 * happy, faces) AS happy_pct",
        "try_divide(years, aged) AS mean_age",
    )


def _read_image_files(spark: SparkSession, download_folder: str) -> DataFrame:
    folder = DownloadFolder(spark, download_folder)
    is_image = F.col("path").endswith(IMAGE_SUFFIX)
    if folder.has_sessions():
        files = ensure_parallelism(folder.files().filter(is_image), "path")
    else:
        files = materialize(
            read_files(list_files(spark, download_folder).filter(is_image)),
            "loose-images",
        )
    return files.selectExpr(
        f"left(path, length(path) - {len(IMAGE_SUFFIX)}) AS uuid",
        "path AS filename",
        "content",
    )


def _aggregate_by_image(model_results: DataFrame) -> DataFrame:
    """Count objects and faces per image. ``years`` sums the non-null ages as integers, and ``aged`` counts them."""

    def sum_over_faces(field: str, value_expr: str, alias: str) -> Column:
        per_box = f"aggregate(faces.{field}, 0L, (total, value) -> total + coalesce(bigint({value_expr}), 0))"
        return F.expr(f"coalesce(sum({per_box}), 0) AS {alias}")

    counts = model_results.groupBy("uuid", "analyzed_in", "error").agg(
        F.expr("count(box_idx) AS objects"),
        F.expr(f"count_if(class_name = '{PERSON}') AS persons"),
        sum_over_faces("age", "1", "faces"),
        sum_over_faces("dominant_gender", f"value = '{WOMAN}'", "women"),
        sum_over_faces("dominant_emotion", "value = 'happy'", "happy"),
        sum_over_faces("age", "value", "years"),
        sum_over_faces("age", "value IS NOT NULL", "aged"),
    )
    return counts.withColumn("status", status_from_error())
