"""Predefined catalog queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from artloom.catalog import artists, audit, reconciliation, selection
from artloom.catalog.selection import STUDY_SUBCLASSIFICATIONS, Selection
from artloom.catalog.tables import read_catalog
from artloom.sources.scratch import checkpoint, new_scratch_path
from artloom.sources.tables import read_table, write_table

FEATURED_PAINTINGS = Selection(
    ["Painting"], STUDY_SUBCLASSIFICATIONS, ["quelv[oa]r", "zostrané"]
)


def download_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run the featured download, returning the URL and manifest row of every image it would request."""
    return selection.plan_download(read_catalog(spark, sf_dir), FEATURED_PAINTINGS)


def images_by_classification(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fetchable images of paintings, excluding study material."""
    catalog = read_catalog(spark, sf_dir, ["images", "objects"])
    images = selection.get_fetchable_images(catalog.images)
    return selection.filter_images_by_classification(
        images, catalog.objects, FEATURED_PAINTINGS
    )


def images_by_artists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fetchable images of the featured artists' works, regardless of classification."""
    catalog = read_catalog(spark, sf_dir, ["images", "constituents", "links"])
    return selection.filter_images_by_artists(
        selection.get_fetchable_images(catalog.images), catalog, FEATURED_PAINTINGS
    )


def selection_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the counts remaining after each filter of the featured download."""
    return selection.compute_selection_funnel(
        read_catalog(spark, sf_dir), FEATURED_PAINTINGS
    )


def matched_artist_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct names that match the featured artist patterns."""
    return artists.count_matched_names(
        read_table(spark, sf_dir, "constituents"), FEATURED_PAINTINGS.artists
    )


def artist_credits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each work's credit line."""
    catalog = read_catalog(spark, sf_dir, ["constituents", "links"])
    return artists.build_artist_credits(catalog.links, catalog.constituents)


def works_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the artist credits per constituent."""
    return artists.works_count(read_table(spark, sf_dir, "objects_constituents"))


def artist_circles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the connected components of artists linked by joint credits."""
    return artists.find_artist_components(
        read_table(spark, sf_dir, "objects_constituents")
    )


def downloaded_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each catalog image that has a downloaded file, joined to its work."""
    return reconciliation.get_downloaded_images(
        read_table(spark, sf_dir, "image_files"), read_catalog(spark, sf_dir)
    )


def images_per_artist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the downloaded images per artist name."""
    files = read_table(spark, sf_dir, "image_files")
    return reconciliation.images_per_artist(files, read_catalog(spark, sf_dir)).select(
        "name", "images"
    )


def works_by_artist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format the downloaded works as numbered lines under each artist's heading."""
    return reconciliation.format_works_by_artist(_read_entries(spark, sf_dir))


def artist_image_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each artist's text list of downloaded files and return the filename counts in the written lists."""
    lists = reconciliation.artist_lists(
        checkpoint(_read_entries(spark, sf_dir).drop("title", "displaydate"))
    )
    return reconciliation.count_listed_files(
        write_table(lists, new_scratch_path(spark, "lists"), "artist_lists")
    )


def catalog_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the defects in the catalog and download folder by type."""
    return audit.count_catalog_defects(
        read_catalog(spark, sf_dir), read_table(spark, sf_dir, "image_files")
    )


def download_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the complete, broken and missing downloads per classification."""
    catalog = read_catalog(spark, sf_dir, ["images", "objects"])
    return audit.compute_download_coverage(
        catalog, read_table(spark, sf_dir, "image_files")
    )


def approx_catalog_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct artists and credited works per classification."""
    return audit.estimate_catalog_counts(
        read_catalog(spark, sf_dir, ["objects", "links"])
    )


def _read_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reconciliation.entries(
        read_table(spark, sf_dir, "image_files"), read_catalog(spark, sf_dir)
    )
