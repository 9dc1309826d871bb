"""Select the images to download and build their manifest metadata."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from artloom.catalog.artists import build_artist_credits, filter_by_name
from artloom.catalog.tables import Catalog, artist_links, deduplicate_images
from artloom.operators.skew import skew_join
from artloom.operators.summaries import unpivot_counts

# Subclassifications of sketches and technical material, which most selections exclude.
STUDY_SUBCLASSIFICATIONS = (
    "Drawing",
    "Work Print",
    "Contact Sheet",
    "Archival",
    "Printmaking Matrices",
)

# IIIF request parameters for the whole image at full size, unrotated and in default quality.
IIIF_URL_SUFFIX = "/full/full/360/default.jpg"

# Manifest metadata columns and their defaults, used only when the source table is absent from the catalog.
METADATA_DEFAULTS = {
    "artist": "Unknown",
    "title": "Untitled",
    "date": "Unknown",
    "classification": "Unknown",
    "medium": "Unknown",
}
MANIFEST_COLUMNS = ("uuid", "filename", *METADATA_DEFAULTS)


@dataclass(frozen=True)
class Selection:
    """Filter criteria for the works whose images should be downloaded. An empty list disables that filter.

    ``artists`` holds regular expressions, or plain substrings if ``literal`` is set. A work matches if any pattern is
    found in any of its artists' names, ignoring case. Classifications must match exactly.
    """

    classifications: Sequence[str] = ()
    excluded_subclassifications: Sequence[str] = ()
    artists: Sequence[str] = ()
    literal: bool = False

    @property
    def filters_type(self) -> bool:
        return bool(self.classifications or self.excluded_subclassifications)

    def is_allowed(self) -> Column:
        return (
            F.col("classification").isin(*self.classifications)
            if self.classifications
            else F.lit(True)
        )

    def is_excluded(self) -> Column:
        """Return a null-safe exclusion predicate: a work with a null subclassification is not excluded."""
        return (
            F.col("subclassification")
            .isin(*self.excluded_subclassifications)
            .eqNullSafe(True)
        )

    def supported_by(self, catalog: Catalog) -> "Selection":
        """Return this selection without the filters that require tables missing from the catalog."""
        supported = (
            replace(self, classifications=(), excluded_subclassifications=())
            if catalog.objects is None
            else self
        )
        return supported if catalog.has_credits else replace(supported, artists=())

    def describe(self) -> list[str]:
        """Return one log line per active filter."""
        filters = {
            "Filtering by artists": self.artists,
            "Allowed classifications": self.classifications,
            "Excluded subclassifications": self.excluded_subclassifications,
        }
        return [
            f"{label}: {', '.join(values)}"
            for label, values in filters.items()
            if values
        ]


def get_fetchable_images(images: DataFrame) -> DataFrame:
    """Return ``uuid``, ``filename``, ``url`` and ``objectid`` for each distinct image that has a IIIF URL."""
    images_with_url = deduplicate_images(images.filter("iiifurl IS NOT NULL"))
    return images_with_url.select(
        "uuid",
        "filename",
        F.concat("iiifurl", F.lit(IIIF_URL_SUFFIX)).alias("url"),
        "objectid",
    )


def filter_works_by_type(objects: DataFrame, selection: Selection) -> DataFrame:
    return objects.filter(selection.is_allowed() & ~selection.is_excluded())


def get_work_ids_by_artists(catalog: Catalog, selection: Selection) -> DataFrame:
    """Return each distinct ``objectid`` credited to a matching artist, even if it is not in the objects table."""
    matched_artists = filter_by_name(
        catalog.constituents, selection.artists, selection.literal
    )
    links = artist_links(catalog.links).join(
        matched_artists, "constituentid", "left_semi"
    )
    return links.select("objectid").dropna().distinct()


def filter_images_by_classification(
    images: DataFrame, objects: DataFrame, selection: Selection
) -> DataFrame:
    """Filter ``images`` by ``objectid`` to works of the selected types. Return all rows if there is no type filter."""
    if not selection.filters_type:
        return images
    return _join_on_objectid(
        images, filter_works_by_type(objects, selection), "left_semi"
    )


def filter_images_by_artists(
    images: DataFrame, catalog: Catalog, selection: Selection
) -> DataFrame:
    """Filter ``images`` by ``objectid`` to works by the selected artists. Return all rows if none are selected."""
    if not selection.artists:
        return images
    return _join_on_objectid(
        images, get_work_ids_by_artists(catalog, selection), "left_semi"
    )


def _join_on_objectid(df: DataFrame, works: DataFrame, how: str) -> DataFrame:
    """Join on ``objectid``, which may be skewed. Null join keys are filtered at the scan, except in a left join."""
    return skew_join(
        df if how == "left" else df.filter("objectid IS NOT NULL"),
        works,
        "objectid",
        how,
    )


def plan_download(catalog: Catalog, selection: Selection = Selection()) -> DataFrame:
    """Return one row per image to download, with its ``url`` and manifest columns.

    Works are filtered and enriched first, so the images are joined only once. Without a filter, images with no
    matching work are kept with null metadata. A credit lists all of a work's artists, not only the matching ones.
    """
    images, works = get_fetchable_images(catalog.images), _build_work_metadata(
        catalog, selection
    )
    if works is not None:
        is_filtered = selection.filters_type or selection.artists
        images = _join_on_objectid(images, works, "inner" if is_filtered else "left")
    default_columns = {
        name: F.lit(value)
        for name, value in METADATA_DEFAULTS.items()
        if name not in images.columns
    }
    return images.withColumns(default_columns).select(*MANIFEST_COLUMNS, "url")


def _build_work_metadata(catalog: Catalog, selection: Selection) -> DataFrame | None:
    if selection.filters_type and catalog.objects is None:
        raise ValueError("Selecting by type needs the catalog's objects.")
    if selection.artists and not catalog.has_credits:
        raise ValueError(
            "Selecting by artist needs the catalog's constituents and links."
        )

    works = None
    if catalog.objects is not None:
        works = filter_works_by_type(catalog.objects, selection).withColumnRenamed(
            "displaydate", "date"
        )
    if not catalog.has_credits:
        return works

    links = catalog.links
    if selection.artists:
        links = _join_on_objectid(
            artist_links(links),
            get_work_ids_by_artists(catalog, selection),
            "left_semi",
        )
    credits = build_artist_credits(links, catalog.constituents)
    if works is None:
        return credits
    if selection.artists:
        return credits.join(
            works, "objectid", "inner" if selection.filters_type else "left"
        )
    return works.join(credits, "objectid", "left" if selection.filters_type else "full")


def compute_selection_funnel(catalog: Catalog, selection: Selection) -> DataFrame:
    """Return the row count ``n`` at each filter ``stage``, for checking a selection before downloading."""
    allowed_works = catalog.objects.filter(selection.is_allowed()).select(
        "objectid", selection.is_excluded().alias("excluded")
    )
    matched_artists = filter_by_name(
        catalog.constituents, selection.artists, selection.literal
    )
    credited_works = get_work_ids_by_artists(catalog, selection)
    works = allowed_works.join(
        credited_works.withColumn("credited", F.lit(True)), "objectid", "full"
    )
    images = skew_join(get_fetchable_images(catalog.images), works, "objectid", "left")
    type_predicate = "NOT excluded" if selection.filters_type else "true"
    artist_predicate = "credited" if selection.artists else "true"
    return unpivot_counts(
        "stage",
        allowed_works.selectExpr(
            "count(*) AS objects_allowed",
            "count_if(excluded) AS objects_excluded",
            "count_if(NOT excluded) AS objects_left",
        ),
        matched_artists.selectExpr("count(*) AS artists_matched"),
        credited_works.selectExpr("count(*) AS artist_objects"),
        images.selectExpr(
            "count(*) AS images_fetchable",
            f"count_if({type_predicate}) AS images_left",
            f"count_if({type_predicate} AND {artist_predicate}) AS images_final",
        ),
    )
