"""Load the four catalog tables from Parquet or from the museum's CSV exports."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from artloom.sources.csv_files import read_csv, write_csv
from artloom.sources.paths import exists
from artloom.sources.schemas import SCHEMAS
from artloom.sources.tables import read_table, run_concurrently

TABLE_NAMES = {
    "images": "published_images",
    "objects": "art_objects",
    "constituents": "constituents",
    "links": "objects_constituents",
}

# Values read as null in the CSV exports. Other placeholders, such as "n.d." for "no date", are kept as text.
NULL_VALUES = ("", "NA", "N/A", "None")

IMAGE_SUFFIX = ".jpg"


@dataclass(frozen=True)
class Catalog:
    """The catalog tables. Images depict objects; links map objects to constituents (people or organisations) by role.

    Tables that a job does not need may be omitted.
    """

    images: DataFrame | None = None
    objects: DataFrame | None = None
    constituents: DataFrame | None = None
    links: DataFrame | None = None

    @property
    def has_credits(self) -> bool:
        return self.links is not None and self.constituents is not None

    def by_table_name(self) -> dict[str, DataFrame]:
        tables = {name: getattr(self, key) for key, name in TABLE_NAMES.items()}
        return {name: table for name, table in tables.items() if table is not None}


def read_catalog(
    spark: SparkSession, folder: str, table_keys: Iterable[str] = TABLE_NAMES
) -> Catalog:
    """Read the given catalog tables from ``{folder}/{table}.parquet``."""
    return Catalog(
        **{key: read_table(spark, folder, TABLE_NAMES[key]) for key in table_keys}
    )


def read_catalog_csv(
    spark: SparkSession, folder: str, table_keys: Iterable[str] = TABLE_NAMES
) -> Catalog:
    """Read the given catalog tables from the CSV exports at ``{folder}/{table}.csv``."""
    return read_catalog_files(
        spark, **{key: get_export_path(spark, folder, key) for key in table_keys}
    )


def get_export_path(spark: SparkSession, folder: str, table_key: str) -> str:
    """Return the path of a table's CSV export. For objects, prefer the museum's ``objects.csv`` if it exists."""
    objects_path = f"{folder}/objects.csv"
    return (
        objects_path
        if table_key == "objects" and exists(spark, objects_path)
        else f"{folder}/{TABLE_NAMES[table_key]}.csv"
    )


def read_catalog_files(spark: SparkSession, **paths: str | None) -> Catalog:
    """Read each catalog table that has a CSV path, applying its declared schema.

    If the links file has no ``link_order``, its row order determines the credit order.
    """

    def read_export(key: str) -> tuple[str, DataFrame]:
        return key, read_csv(
            spark,
            paths[key],
            SCHEMAS[TABLE_NAMES[key]],
            NULL_VALUES,
            order_column="link_order",
        )

    return Catalog(
        **dict(
            run_concurrently(
                spark, *(partial(read_export, key) for key in paths if paths[key])
            )
        )
    )


def write_catalog_csv(spark: SparkSession, catalog: Catalog, folder: str) -> None:
    """Export the catalog in the format expected by ``read_catalog_csv``."""
    run_concurrently(
        spark,
        *(
            partial(write_csv, df, folder, name)
            for name, df in catalog.by_table_name().items()
        ),
    )


def image_filename() -> Column:
    """Return a column expression for an image's stored filename."""
    return F.concat("uuid", F.lit(IMAGE_SUFFIX))


def deduplicate_images(images: DataFrame) -> DataFrame:
    """Drop duplicate image rows, rename ``depictstmsobjectid`` to ``objectid`` and add ``filename``."""
    distinct_images = images.withColumnRenamed(
        "depictstmsobjectid", "objectid"
    ).distinct()
    return distinct_images.withColumn("filename", image_filename())


def artist_links(links: DataFrame) -> DataFrame:
    """Return the links with the artist role, excluding roles such as owner or donor."""
    return links.filter("roletype = 'artist'")
