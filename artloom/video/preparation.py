"""Preprocess frames into model inputs and compute control images."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from artloom.functions.pictures import model_height, model_width
from artloom.media.edges import detect_edges
from artloom.media.pixels import resize, to_picture, value_sum
from artloom.operators.tasks import flat_map_rows
from artloom.sources.tables import ensure_parallelism
from artloom.video.sampling import FRAME_FORMAT_COLUMNS, IMAGE_SCHEMA

MODEL_WIDTH = 512
# Target workload per task. Even the smallest frame costs about as much as one with ``MIN_PIXELS`` pixels.
PIXELS_PER_TASK = 1 << 30
MIN_PIXELS = 1 << 15

# Input columns for ``prepare_image``.
IMAGE_INPUT_COLUMNS = ("data", *FRAME_FORMAT_COLUMNS, "new_height", "new_width")


def with_target_size(frames: DataFrame, width: int | None) -> DataFrame:
    """Add each frame's target size (unchanged if ``width`` is None). Drop frames that would resize to zero height."""
    if width is None:
        return frames.selectExpr("*", "height AS new_height", "width AS new_width")
    size = {
        "new_height": model_height(F.col("height"), F.col("width"), width),
        "new_width": F.lit(model_width(width)),
    }
    return frames.withColumns(size).filter("new_height > 0")


def sum_prepared_pixels() -> Column:
    """Sum the preprocessing cost, in pixels, of a group of frames from ``with_target_size``."""
    return F.sum(F.expr(f"greatest(bigint(new_height) * new_width, {MIN_PIXELS})"))


def estimate_preparation_tasks(frames: DataFrame, width: int | None) -> int:
    """Estimate the task count for about ``PIXELS_PER_TASK`` output pixels each. Triggers a scan of ``frames``."""
    return math.ceil(
        (with_target_size(frames, width).agg(sum_prepared_pixels()).first()[0] or 0)
        / PIXELS_PER_TASK
    )


def repartition_frames(frames: DataFrame, width: int | None = MODEL_WIDTH) -> DataFrame:
    """Repartition frames by preprocessing cost, since stored size is a poor estimate when frames are upscaled.

    Skips the shuffle if the input already has enough partitions.
    """
    cores = frames.sparkSession.sparkContext.defaultParallelism
    n_tasks = estimate_preparation_tasks(frames, width)
    if n_tasks <= frames.rdd.getNumPartitions():
        return ensure_parallelism(frames, "video_id", "frame_idx")
    return frames.repartition(
        math.ceil(n_tasks / cores) * cores, "video_id", "frame_idx"
    )


def prepare_image(values: Sequence) -> np.ndarray:
    """Convert a frame's ``IMAGE_INPUT_COLUMNS`` values to a resized, 8-bit, channels-last image."""
    *frame_fields, height, width = values
    image = to_picture(*frame_fields)
    return image if image.shape[:2] == (height, width) else resize(image, height, width)


def map_frames(
    frames: DataFrame,
    width: int | None,
    func: Callable[..., Iterable[tuple]],
    output_schema: str,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Call ``func(image, *extra_columns)`` on each preprocessed frame. Upscaled pixels stay local to the task."""
    n_image_columns = len(IMAGE_INPUT_COLUMNS)
    return flat_map_rows(
        with_target_size(frames, width),
        lambda *values: func(
            prepare_image(values[:n_image_columns]), *values[n_image_columns:]
        ),
        [*IMAGE_INPUT_COLUMNS, *extra_columns],
        output_schema,
        keep=["video_id", "frame_idx", "position", *extra_columns],
    )


def prepare_frames(frames: DataFrame, width: int | None = MODEL_WIDTH) -> DataFrame:
    """Convert frames to 8-bit, channels-last images without alpha, resized to ``width`` with sides divisible by 8."""
    prepared = map_frames(
        frames, width, lambda image: [(*image.shape, image.tobytes())], IMAGE_SCHEMA
    )
    return prepared.selectExpr("*", "'HWC' AS layout", "'uint8' AS dtype")


def compute_frame_statistics(
    frames: DataFrame, width: int | None = MODEL_WIDTH
) -> DataFrame:
    """Compute size, mean and standard deviation per ``prepare_frames`` frame to detect blank or badly scaled input.

    ``corner_mean`` averages the first channel's top-left quadrant, so it changes if axes or channels are swapped.
    """

    def compute_stats(image: np.ndarray) -> Iterator[tuple]:
        height, new_width, channels = image.shape
        mean = value_sum(image) / image.size
        variance = value_sum(np.square(image, dtype=np.uint16)) / image.size - mean**2
        corner = image[: max(height // 2, 1), : max(new_width // 2, 1), 0]
        yield new_width, height, channels, mean, max(variance, 0) ** 0.5, value_sum(
            corner
        ) / corner.size

    output_schema = "width int, height int, channels int, mean_value double, stddev_value double, corner_mean double"
    return map_frames(frames, width, compute_stats, output_schema).drop("position")


def compute_edge_maps(
    frames: DataFrame, width: int | None = None, low: int = 100, high: int = 200
) -> DataFrame:
    """Compute each frame's Canny edge map (``edges``, one byte per pixel) and its ``edge_pixels`` count."""

    def compute_edge_map(image: np.ndarray) -> Iterator[tuple]:
        edges = detect_edges(image, low, high)
        yield *edges.shape, np.count_nonzero(edges), edges.tobytes()

    return map_frames(
        frames,
        width,
        compute_edge_map,
        "height int, width int, edge_pixels bigint, edges binary",
    )
