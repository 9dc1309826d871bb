"""Data quality checks for the catalog and download folder: defect counts, download coverage and size estimates."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from artloom.catalog.selection import get_fetchable_images
from artloom.catalog.tables import IMAGE_SUFFIX, Catalog, artist_links, image_filename
from artloom.functions.numbers import percent
from artloom.functions.pictures import is_complete_ppm
from artloom.functions.text import coalesce_text
from artloom.operators.skew import skew_join
from artloom.operators.summaries import unpivot_counts

UNCLASSIFIED = "Unknown"

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
HLL_PRECISION = 14


def count_catalog_defects(catalog: Catalog, files: DataFrame) -> DataFrame:
    """Return a count ``n`` for each ``defect`` type that excludes images from a download or reconciliation."""
    objects = catalog.objects.selectExpr("objectid", "true AS has_object")
    constituents = catalog.constituents.selectExpr(
        "constituentid", "artistofngaobject <=> 1 AS flagged"
    )
    credited_ids = artist_links(catalog.links).select("constituentid").distinct()
    unflagged_artists = constituents.filter("NOT flagged").join(
        credited_ids, "constituentid"
    )
    expected_files = catalog.images.select(image_filename().alias("path")).distinct()
    orphan_files = files.filter(F.col("path").endswith(IMAGE_SUFFIX)).join(
        expected_files, "path", "left_anti"
    )
    return unpivot_counts(
        "defect",
        _count_image_defects(catalog.images, objects),
        _count_link_defects(catalog.links, objects, constituents),
        unflagged_artists.selectExpr("count(*) AS artist_not_flagged"),
        orphan_files.selectExpr("count(*) AS file_without_image"),
    )


def _count_image_defects(images: DataFrame, objects: DataFrame) -> DataFrame:
    image_rows = images.selectExpr(
        "uuid", "depictstmsobjectid AS objectid", "iiifurl IS NULL AS no_url"
    )
    return skew_join(
        image_rows.groupBy(image_rows.columns).count(), objects, "objectid", "left"
    ).selectExpr(
        "coalesce(sum(count - 1), 0) AS image_repeated",
        "count_if(no_url) AS image_without_url",
        "count_if(has_object IS NULL) AS image_without_object",
    )


def _count_link_defects(
    links: DataFrame, objects: DataFrame, constituents: DataFrame
) -> DataFrame:
    pair_counts = links.groupBy("objectid", "constituentid").agg(
        F.expr("count(*) AS links"),
        F.expr("count_if(roletype = 'artist') AS credits"),
        F.expr("objectid IS NOT NULL AND constituentid IS NOT NULL AS has_both_ids"),
    )
    work_stats = (
        skew_join(pair_counts, constituents, "constituentid", "left")
        .groupBy("objectid")
        .agg(
            F.expr("sum(links) AS links"),
            F.expr("sum(if(flagged IS NULL, links, 0)) AS unknown_people"),
            F.expr("sum(if(credits > 0 AND has_both_ids, credits - 1, 0)) AS repeats"),
            F.expr("bool_or(credits > 0 AND flagged IS NOT NULL) AS has_artist"),
        )
    )
    return work_stats.join(objects, "objectid", "full").selectExpr(
        "coalesce(sum(links) FILTER (WHERE has_object IS NULL), 0) AS link_without_object",
        "coalesce(sum(unknown_people), 0) AS link_without_constituent",
        "coalesce(sum(repeats), 0) AS artist_link_repeated",
        "count_if(has_object AND has_artist IS NOT TRUE) AS object_without_artist",
    )


def count_object_references(catalog: Catalog) -> DataFrame:
    """Return every work with counts of the ``images`` and ``links`` rows that reference it, including duplicates."""
    references = catalog.images.selectExpr(
        "depictstmsobjectid AS objectid", "true AS is_image"
    ).union(catalog.links.selectExpr("objectid", "false"))
    counts = references.groupBy("objectid").agg(
        F.expr("count_if(is_image) AS images"),
        F.expr("count_if(NOT is_image) AS links"),
    )
    return catalog.objects.join(counts, "objectid", "left").fillna(
        0, ["images", "links"]
    )


def add_file_status(images: DataFrame, file_checks: DataFrame) -> DataFrame:
    """Add ``found`` (complete, broken or missing) to images, given files with ``path`` and a ``complete`` flag."""
    joined = images.join(
        file_checks.withColumnRenamed("path", "filename"), "filename", "left"
    )
    return joined.withColumn(
        "found",
        F.expr(
            "CASE WHEN complete THEN 'complete' WHEN NOT complete THEN 'broken' ELSE 'missing' END"
        ),
    )


def compute_download_coverage(
    catalog: Catalog,
    files: DataFrame,
    is_complete: Callable[[str], Column] = is_complete_ppm,
) -> DataFrame:
    """Count the complete, broken and missing downloads of fetchable images per classification."""
    file_checks = files.select(
        "path",
        is_complete("content").alias("complete"),
        F.octet_length("content").alias("size"),
    )
    images = skew_join(
        add_file_status(get_fetchable_images(catalog.images), file_checks),
        catalog.objects,
        "objectid",
        "left",
    )
    complete_count = F.count_if("complete")
    return images.groupBy(
        coalesce_text("classification", UNCLASSIFIED).alias("classification")
    ).agg(
        F.expr("count(*) AS images"),
        complete_count.alias("complete"),
        F.expr("count_if(found = 'broken') AS broken"),
        F.expr("count_if(found = 'missing') AS missing"),
        percent(complete_count, F.count("*")).alias("complete_pct"),
        F.expr("sum(if(found = 'complete', size, 0)) AS complete_bytes"),
    )


def estimate_catalog_counts(catalog: Catalog) -> DataFrame:
    """Count artist ``links`` exactly and distinct ``artists`` and ``works`` with HyperLogLog, per classification."""
    links = skew_join(
        artist_links(catalog.links).filter("constituentid IS NOT NULL"),
        catalog.objects,
        "objectid",
    )
    return links.groupBy(
        coalesce_text("classification", UNCLASSIFIED).alias("classification")
    ).agg(
        F.count("*").alias("links"),
        F.hll_sketch_estimate(F.hll_sketch_agg("constituentid", HLL_PRECISION)).alias(
            "artists"
        ),
        F.hll_sketch_estimate(F.hll_sketch_agg("objectid", HLL_PRECISION)).alias(
            "works"
        ),
    )
