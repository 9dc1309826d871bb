"""Download job: select and fetch catalog images, storing the images, log and manifest in one folder."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession

from artloom.catalog.audit import add_file_status
from artloom.catalog.download_folder import DownloadFolder
from artloom.catalog.fetching import Fetcher, FetchLimits, http_fetcher
from artloom.catalog.selection import Selection, plan_download
from artloom.catalog.tables import (
    Catalog,
    artist_links,
    read_catalog_csv,
    read_catalog_files,
)
from artloom.functions.pictures import is_complete_picture
from artloom.operators.tasks import Loader
from artloom.sources.scratch import checkpoint
from artloom.sources.tables import materialize


def download_collection(
    spark: SparkSession,
    catalog_folder: str,
    output_folder: str,
    selection: Selection = Selection(),
    load_fetcher: Loader[Fetcher] = http_fetcher,
    limits: FetchLimits = FetchLimits(),
) -> DataFrame:
    """Run a download session from the catalog's CSV exports and return the written manifest."""
    folder = DownloadFolder(spark, output_folder)
    run_session(
        read_catalog_csv(spark, catalog_folder), folder, selection, load_fetcher, limits
    )
    return folder.manifest()


def download_from_files(
    spark: SparkSession,
    output_folder: str,
    images: str,
    objects: str | None = None,
    constituents: str | None = None,
    links: str | None = None,
    selection: Selection = Selection(),
    load_fetcher: Loader[Fetcher] = http_fetcher,
    limits: FetchLimits = FetchLimits(),
) -> DataFrame:
    """Run a download session from the provided CSV exports and return the written manifest.

    If a file is omitted, filters that depend on it are disabled and its metadata is filled with placeholders.
    """
    catalog = read_catalog_files(
        spark, images=images, objects=objects, constituents=constituents, links=links
    )
    folder = DownloadFolder(spark, output_folder)
    selection = selection.supported_by(catalog)
    if selection.artists:
        # Materialize the links to avoid parsing the whole CSV twice: once to find the works and once to credit them.
        valid_links = artist_links(catalog.links).filter(
            "objectid IS NOT NULL AND constituentid IS NOT NULL"
        )
        catalog = replace(catalog, links=materialize(valid_links, "artist-links"))
    run_session(catalog, folder, selection, load_fetcher, limits)
    return folder.manifest()


def run_session(
    catalog: Catalog,
    folder: DownloadFolder,
    selection: Selection = Selection(),
    load_fetcher: Loader[Fetcher] = http_fetcher,
    limits: FetchLimits = FetchLimits(),
) -> None:
    """Fetch every selected image, even if already stored, and overwrite the manifest with this session's successes."""
    attempts = folder.fetch(
        plan_download(catalog, selection), selection, load_fetcher, limits
    )
    folder.close_session(attempts.filter("status = 'SUCCESS'"))


def resume_session(
    catalog: Catalog,
    folder: DownloadFolder,
    selection: Selection = Selection(),
    load_fetcher: Loader[Fetcher] = http_fetcher,
    limits: FetchLimits = FetchLimits(),
    is_complete: Callable[[str], Column] = is_complete_picture,
) -> DataFrame:
    """Fetch only the selected images whose file is missing or fails ``is_complete``.

    Returns each image's ``uuid``, prior file state (``found``) and ``status``, which is KEPT if already complete.
    The manifest lists both existing and newly fetched images, as it would after an uninterrupted download.
    """
    plan = checkpoint(
        add_file_status(
            plan_download(catalog, selection), folder.listing(complete=is_complete)
        )
    )
    pending = plan.filter("found != 'complete'").drop(
        "found", "complete", "modified_at"
    )
    attempts = folder.fetch(pending, selection, load_fetcher, limits)
    results = plan.join(attempts.select("uuid", "status"), "uuid", "left").fillna(
        {"status": "KEPT"}
    )
    folder.close_session(results.filter("status IN ('KEPT', 'SUCCESS')"))
    return results.select("uuid", "found", "status")
