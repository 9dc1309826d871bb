"""Read a painting archive in its usual delivery format: a CSV of descriptions and a folder of images."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from artloom.catalog.tables import NULL_VALUES
from artloom.sources.csv_files import read_csv
from artloom.sources.loose_files import read_files
from artloom.sources.paths import qualify_path
from artloom.sources.schemas import PAINTING_DESCRIPTIONS_SCHEMA
from artloom.sources.tables import write_table

DESCRIPTIONS_FILE = "description.csv"


def read_descriptions(
    spark: SparkSession, descriptions_csv: str, null_values: Sequence[str] = ()
) -> DataFrame:
    """Read the raw descriptions, treating ``null_values`` as null. If absent, ``image_id`` comes from row order."""
    return read_csv(
        spark,
        descriptions_csv,
        PAINTING_DESCRIPTIONS_SCHEMA,
        null_values,
        order_column="image_id",
    )


def read_archive(
    spark: SparkSession, descriptions_csv: str, image_folder: str
) -> DataFrame:
    """Return a ``paintings`` table: each description with its file's ``content``, or null if the file is missing."""
    descriptions = read_descriptions(spark, descriptions_csv, NULL_VALUES).withColumns(
        {"folder": F.lit(qualify_path(spark, image_folder)), "path": F.col("filename")}
    )
    return read_files(descriptions).drop("folder", "path")


def load_archive(
    spark: SparkSession,
    archive_folder: str,
    output_folder: str,
    descriptions_csv: str | None = None,
) -> DataFrame:
    """Ingest an archive into ``paintings.parquet`` and return it. ``descriptions_csv`` overrides the default CSV."""
    archive = read_archive(
        spark,
        descriptions_csv or f"{archive_folder}/{DESCRIPTIONS_FILE}",
        archive_folder,
    )
    return write_table(archive, output_folder, "paintings.parquet")
