"""Catalog jobs: load and compare CSV exports, search artists, and reconcile downloads."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from artloom.catalog import artists, reconciliation
from artloom.catalog.changes import diff_catalogs
from artloom.catalog.download_folder import DownloadFolder
from artloom.catalog.download_log import read_attempts
from artloom.catalog.tables import IMAGE_SUFFIX, Catalog, read_catalog, read_catalog_csv
from artloom.sources.csv_files import read_csv, write_csv
from artloom.sources.loose_files import list_files
from artloom.sources.scratch import checkpoint
from artloom.sources.tables import run_concurrently, write_table, write_tables

_ARTIST_TABLES = ("constituents", "links")


class ReconciliationResult(NamedTuple):
    """The number of ``.jpg`` files in the download folder, and the three output tables."""

    image_files: int
    export: DataFrame
    images_per_artist: DataFrame
    artist_lists: DataFrame


def load_catalog(
    spark: SparkSession, catalog_folder: str, output_folder: str
) -> Catalog:
    """Convert the four CSV exports to typed Parquet tables that downstream jobs can split and prune; return them."""
    tables = read_catalog_csv(spark, catalog_folder).by_table_name()
    write_tables(
        output_folder, **{f"{name}.parquet": df for name, df in tables.items()}
    )
    return read_catalog(spark, output_folder)


def compare_catalogs(
    spark: SparkSession, old_folder: str, new_folder: str, output_folder: str
) -> DataFrame:
    """Write and return the ``changes`` table of images that differ between two catalog exports."""
    old_catalog, new_catalog = (
        read_catalog_csv(spark, folder) for folder in (old_folder, new_folder)
    )
    return write_table(
        diff_catalogs(old_catalog, new_catalog), output_folder, "changes"
    )


def load_download_log(
    spark: SparkSession, log_path: str, output_folder: str
) -> DataFrame:
    """Parse a text log with any number of sessions, then write and return the ``attempts`` table."""
    return write_table(read_attempts(spark, log_path), output_folder, "attempts")


def look_up_artists(
    spark: SparkSession,
    catalog_folder: str,
    terms: Sequence[str],
    literal: bool = False,
) -> DataFrame:
    """Return the artists matching each search term. Works are not counted, so only the constituents table is read."""
    return artists.find_artists(
        read_catalog_csv(spark, catalog_folder, ["constituents"]).constituents,
        terms,
        literal,
    )


def search_catalog(
    spark: SparkSession,
    catalog_folder: str,
    terms: Sequence[str],
    literal: bool = False,
) -> DataFrame:
    """Return the artists matching each search term, ranked by number of works."""
    catalog = read_catalog_csv(spark, catalog_folder, _ARTIST_TABLES)
    return artists.search_artists(catalog.constituents, catalog.links, terms, literal)


def rank_catalog_artists(
    spark: SparkSession, catalog_folder: str, limit: int = 20
) -> DataFrame:
    """Return the top ``limit`` constituents by number of artist credits."""
    catalog = read_catalog_csv(spark, catalog_folder, _ARTIST_TABLES)
    return artists.get_top_artists(catalog.constituents, catalog.links, limit)


def reconcile_downloads(
    spark: SparkSession, download_folder: str, catalog_folder: str, output_folder: str
) -> ReconciliationResult:
    """Match downloads to the catalog and overwrite ``dataset_info.csv``, ``images_per_artist`` and ``artist_lists``.

    ``download_folder`` is the output of the download job or any folder of image files.
    """
    folder = DownloadFolder(spark, download_folder)
    files = (
        folder.listing()
        if folder.has_sessions()
        else checkpoint(list_files(spark, download_folder))
    )
    entries = checkpoint(
        reconciliation.entries(files, read_catalog_csv(spark, catalog_folder))
    )
    export = entries.select(*reconciliation.EXPORT_COLUMNS)
    artist_names = entries.selectExpr("preferreddisplayname AS name").dropna()
    image_counts = artist_names.groupBy("name").agg(F.count("*").alias("images"))

    def write_export() -> DataFrame:
        path = write_csv(export, output_folder, "dataset_info", replace=True)
        return read_csv(spark, path, export.schema, header=export.columns)

    return ReconciliationResult(
        *run_concurrently(
            spark,
            files.filter(F.col("path").endswith(IMAGE_SUFFIX)).count,
            write_export,
            lambda: write_table(
                image_counts, output_folder, "images_per_artist", replace=True
            ),
            lambda: write_table(
                reconciliation.artist_lists(entries),
                output_folder,
                "artist_lists",
                replace=True,
            ),
        )
    )
