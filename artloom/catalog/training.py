"""Preprocess selected artists' downloaded paintings into square, normalised images for training a style model."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artloom.catalog.artists import join_artist_names
from artloom.catalog.selection import Selection, filter_images_by_classification
from artloom.catalog.tables import Catalog, deduplicate_images
from artloom.functions.text import string_array
from artloom.media.pixels import resize
from artloom.media.ppm import PPM, ImageCodec
from artloom.operators.skew import prepare_build_side, skew_join
from artloom.operators.tasks import attempt, flat_map_rows, task_count

_PREPROCESSED_SCHEMA = (
    "status string, source_width int, source_height int, mean_red double, mean_green double, mean_blue double, "
    "corner_mean double, pixels binary"
)


class TrainingForm(NamedTuple):
    """The output side length in pixels, the normalised values for black and white, and the NumPy dtype."""

    side: int = 512
    low: float = 0.0
    high: float = 1.0
    dtype: str = "float32"


def select_training_images(
    files: DataFrame,
    catalog: Catalog,
    artists: Sequence[str],
    classifications: Sequence[str] = ("Painting",),
) -> DataFrame:
    """Return ``uuid``, ``artist`` and ``content`` for downloaded works by ``artists``, matched by exact name.

    A work with multiple artists is assigned to the one listed first in ``artists``.
    """
    artist_names = string_array(artists)
    selected_artists = catalog.constituents.filter(
        F.col("preferreddisplayname").isin(*artists)
    )
    first_artist_position = F.min(
        F.array_position(artist_names, F.col("preferreddisplayname"))
    ).cast("int")
    works = join_artist_names(catalog.links, selected_artists).groupBy("objectid")
    works = works.agg(F.element_at(artist_names, first_artist_position).alias("artist"))
    works = filter_images_by_classification(
        works, catalog.objects, Selection(classifications)
    )
    images = skew_join(
        deduplicate_images(catalog.images.select("uuid", "depictstmsobjectid")),
        works,
        "objectid",
    )
    selected_images = prepare_build_side(
        images.selectExpr("filename AS path", "uuid", "artist")
    )
    return files.join(selected_images, "path").select("uuid", "artist", "content")


def preprocess_images(
    images: DataFrame,
    image_format: TrainingForm = TrainingForm(),
    codec: ImageCodec = PPM,
) -> DataFrame:
    """Resize and normalise each image to ``image_format``, without preserving its aspect ratio.

    ``pixels`` is laid out by row, column and channel. The channel means and the mean of the top-left quadrant allow
    checking a dataset without loading its pixels. Images that fail to decode get the ``status`` "unreadable" and
    nulls in the other computed columns.
    """
    side, low, high, dtype = image_format

    def preprocess_image(content: bytes | None) -> Iterator[tuple]:
        image, error = attempt(codec.decode, content)
        if error:
            yield "unreadable", *[None] * 7
            return
        pixels = resize(low + image * ((high - low) / 255), side, side, np.float64)
        corner_mean = pixels[: side // 2, : side // 2].mean(axis=0).mean()
        height, width, _ = image.shape
        yield "ok", width, height, *pixels.mean(axis=0).mean(
            axis=0
        ), corner_mean, pixels.astype(dtype).tobytes()

    passthrough_columns = [name for name in images.columns if name != "content"]
    return flat_map_rows(
        images.repartition(task_count(images), "uuid"),
        preprocess_image,
        ["content"],
        _PREPROCESSED_SCHEMA,
        passthrough_columns,
    )
