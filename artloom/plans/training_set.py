"""Training set job: preprocess downloaded paintings by selected artists for training a style model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from artloom.catalog.tables import Catalog
from artloom.catalog.training import (
    TrainingForm,
    preprocess_images,
    select_training_images,
)
from artloom.media.ppm import PPM, ImageCodec
from artloom.sources.tables import write_table


def build_training_set(
    files: DataFrame,
    catalog: Catalog,
    artists: Sequence[str],
    output_folder: str,
    image_format: TrainingForm = TrainingForm(),
    codec: ImageCodec = PPM,
) -> DataFrame:
    """Write the preprocessed images with their artist, and return one row of statistics per selected image.

    The training set is the ``pictures/status=ok`` partition. Unreadable files are excluded from it and recorded,
    without pixels, in ``pictures/status=unreadable``.
    """
    preprocessed = preprocess_images(
        select_training_images(files, catalog, artists), image_format, codec
    )
    return write_table(
        preprocessed, output_folder, "pictures", partition_by=["status"]
    ).drop("pixels")
