"""Build an inventory of the image files in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from artloom.catalog.tables import IMAGE_SUFFIX
from artloom.functions.pictures import ppm_size
from artloom.functions.text import file_stem
from artloom.sources.loose_files import list_files, read_files


def scan_images(
    spark: SparkSession, *folders: str, suffix: str = IMAGE_SUFFIX
) -> DataFrame:
    """Return the ``stem``, size and checksum of each file whose name ends in ``suffix``, including empty files.

    ``width`` and ``height`` are null unless the file is a complete PPM image. Files with other suffixes are not opened.
    """
    files = read_files(
        list_files(spark, *folders).filter(F.col("path").endswith(suffix))
    )
    return files.withColumn("size", ppm_size("content")).select(
        F.col("path").alias("filename"),
        file_stem("path").alias("stem"),
        "size_bytes",
        F.md5("content").alias("content_md5"),
        "size.*",
    )
