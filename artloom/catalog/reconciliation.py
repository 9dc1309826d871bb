"""Reconcile downloaded files with the catalog.

``files`` has one row per file, with ``path`` and ``modified_at``; the content is never read. An *entry* pairs a
downloaded image with one artist link of its work, so a joint work has an entry for each of its artists.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artloom.catalog.artists import UNKNOWN_PLACEHOLDER, join_artist_names
from artloom.catalog.tables import IMAGE_SUFFIX, Catalog, artist_links, image_filename
from artloom.functions.text import fill_template, to_safe_filename
from artloom.operators.ranking import with_row_number
from artloom.operators.skew import skew_join, salt_large_groups

EXPORT_COLUMNS = ("uuid", "preferreddisplayname", "title", "displaydate")
LIST_SUFFIX = "_images.txt"
LINES_PER_PART = 100_000


def get_downloaded_images(files: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the images that have a file and a matching work, with ``modified_at`` and the work's columns."""
    return skew_join(
        _join_images_to_files(files, catalog.images), catalog.objects, "objectid"
    )


def entries(files: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each entry's export columns, ``filename`` and ``link_order``. Works without an artist are excluded."""
    return _join_artists(get_downloaded_images(files, catalog), catalog).select(
        *EXPORT_COLUMNS, "filename", "link_order"
    )


def images_per_artist(files: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the entry count (``images``) and latest file timestamp (``last_file_at``) per artist ``name``.

    Artists with the same name are grouped together. Images are pre-aggregated per work before the join to links, so
    individual entries are never materialized.
    """
    per_work = _join_images_to_files(files, catalog.images).groupBy("objectid")
    per_work = per_work.agg(
        F.count("*").alias("images"), F.max("modified_at").alias("last_file_at")
    )
    with_artists = _filter_named_artists(
        _join_artists(
            per_work.join(catalog.objects.select("objectid"), "objectid"), catalog
        )
    )
    return with_artists.groupBy("name").agg(
        F.sum("images").alias("images"), F.max("last_file_at").alias("last_file_at")
    )


def map_filenames_to_works(images: DataFrame) -> DataFrame:
    """Map each ``filename`` to the ``objectid`` it depicts, deduplicating image rows."""
    return images.groupBy(image_filename().alias("filename")).agg(
        F.max("depictstmsobjectid").alias("objectid")
    )


def count_links_by_artist(catalog: Catalog) -> DataFrame:
    """Count the ``links`` per known ``objectid`` and artist ``name``. Each link produces one entry per image."""
    named_links = _filter_named_artists(
        _join_artists(catalog.objects.select("objectid"), catalog)
    )
    return named_links.groupBy("objectid", "name").agg(F.count("*").alias("links"))


def format_works_by_artist(entries_df: DataFrame) -> DataFrame:
    """Format each entry as a numbered ``line``, in uuid order, with the artist's uppercase name as its ``heading``."""
    with_defaults = _filter_named_artists(entries_df).fillna(
        UNKNOWN_PLACEHOLDER, ["title", "displaydate"]
    )
    lines = with_defaults.select(
        "name",
        "uuid",
        "link_order",
        fill_template("{filename} - {title} ({displaydate})").alias("line"),
    )
    numbered_lines = with_row_number(
        lines, ["uuid", "link_order"], "line_no", within=["name"]
    )
    return numbered_lines.selectExpr(
        "name", "line_no", "upper(name) AS heading", "line"
    )


def artist_lists(
    entries_df: DataFrame, lines_per_part: int = LINES_PER_PART
) -> DataFrame:
    """Build a ``text`` of filenames, one line per entry, for each ``list_name``.

    Artists with the same sanitized name share a list. Lists longer than about ``lines_per_part`` lines are split into
    numbered ``part``s, so no artist's list has to fit in a single task. ``entries_df`` is read twice.
    """
    lines = _filter_named_artists(entries_df).select(
        F.concat(to_safe_filename("name"), F.lit(LIST_SUFFIX)).alias("list_name"),
        "filename",
        "link_order",
    )
    salted_lines = salt_large_groups(
        lines, ["list_name"], ["filename", "link_order"], lines_per_part
    )
    return salted_lines.groupBy("list_name", "part").agg(
        F.expr(
            r"listagg(filename, '\n') WITHIN GROUP (ORDER BY filename) || '\n' AS text"
        )
    )


def count_listed_files(lists: DataFrame) -> DataFrame:
    """Count how many ``times`` each ``filename`` occurs in each list."""
    lines = lists.selectExpr(
        "list_name", r"explode(split(left(text, length(text) - 1), '\n')) AS filename"
    )
    return lines.groupBy("list_name", "filename").agg(F.count("*").alias("times"))


def render_list_files(lists: DataFrame) -> DataFrame:
    """Convert lists to ``path`` and ``content`` for ``write_files``. Even single-part lists get a part number suffix."""
    return lists.selectExpr(
        "format_string('%s.%05d', list_name, part) AS path", "text AS content"
    )


def _join_images_to_files(files: DataFrame, images: DataFrame) -> DataFrame:
    """Join images to their files. Deduplication and the join share a single shuffle on filename."""
    matched = map_filenames_to_works(images).join(
        files.selectExpr("path AS filename", "modified_at"), "filename"
    )
    return matched.withColumn(
        "uuid", F.expr(f"left(filename, length(filename) - {len(IMAGE_SUFFIX)})")
    )


def _join_artists(works: DataFrame, catalog: Catalog) -> DataFrame:
    return join_artist_names(
        skew_join(works, artist_links(catalog.links), "objectid"), catalog.constituents
    )


def _filter_named_artists(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("preferreddisplayname", "name").filter(
        "name IS NOT NULL"
    )
