"""Downsample videos to a target frame rate and extract the sampled frames into a table.

A *frames* table contains ``video_id``, ``frame_idx``, ``position`` (the index among the video's readable frames), the
raw ``data``, and the ``FRAME_FORMAT_COLUMNS`` that describe it.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import takewhile

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artloom.operators.tasks import Loader, attempt, flat_map_rows, per_worker

TARGET_FPS = 15
# Fallback values for missing container metadata.
DEFAULT_NUM_FRAMES = 300
DEFAULT_SOURCE_FPS = 30

FRAME_FORMAT_COLUMNS = ("height", "width", "channels", "layout", "dtype")
IMAGE_SCHEMA = "height int, width int, channels int, data binary"

# Opens encoded content as a sequence of lazily decoded height x width x channels arrays. The sequence
# may expose num_frames and average_fps attributes, holding the container metadata or None.
VideoDecoder = Callable[[bytes], Sequence[np.ndarray]]

_PLAN_BLOCK_SIZE = 4096
_METADATA_COLUMNS = ("num_frames", "average_fps")


def with_sampling_plan(
    videos: DataFrame, fps: float = TARGET_FPS, max_frames: int | None = None
) -> DataFrame:
    """Add the integer ``step`` between sampled frames and the ``planned_frames`` count.

    The step is rounded down, so 29.97 fps keeps every frame. An incomplete final stride is dropped.
    """
    with_step = videos.withColumn(
        "step",
        F.expr(
            f"greatest(1, floor(coalesce(average_fps, {DEFAULT_SOURCE_FPS}) / {fps}))"
        ),
    )
    num_strides = F.expr(
        f"int(greatest(0, coalesce(num_frames, {DEFAULT_NUM_FRAMES}) DIV step))"
    )
    return with_step.withColumn(
        "planned_frames", F.least(num_strides, F.lit(max_frames))
    )


def plan_frames(
    videos: DataFrame, fps: float = TARGET_FPS, max_frames: int | None = None
) -> DataFrame:
    """Return one row per frame to sample, using only video metadata.

    Plans are split into blocks and repartitioned before exploding, so a huge reported frame count does not cause skew.
    """
    plans = with_sampling_plan(videos, fps, max_frames).filter("planned_frames > 0")
    blocks = plans.selectExpr(
        "video_id",
        "step",
        "planned_frames",
        f"explode(sequence(0L, planned_frames - 1, {_PLAN_BLOCK_SIZE})) AS first",
    )
    ordinals = blocks.repartition("video_id", "first").selectExpr(
        "*",
        f"explode(sequence(first, least(first + {_PLAN_BLOCK_SIZE}, planned_frames) - 1)) AS ordinal",
    )
    return ordinals.selectExpr(
        "video_id", "int(ordinal * step) AS frame_idx", "int(ordinal)", "int(step)"
    )


def extract_frames(
    videos: DataFrame, fps: float = TARGET_FPS, max_frames: int | None = None
) -> DataFrame:
    """Build a frames table from already decoded ``frames``, skipping missing and truncated frames.

    Frames are selected and numbered within each video's row, so pixel data is never shuffled or passed to Python.
    """
    frame_size_expr = "bigint(height) * width * channels * if(dtype = 'float32', 4, 1)"
    valid_frames_expr = f"""
        array_compact(transform(frames, (frame, at) ->
            if(at % step = 0 AND at DIV step < planned_frames AND length(frame) = {frame_size_expr}, (at, frame), NULL)))"""
    frames = with_sampling_plan(videos, fps, max_frames).selectExpr(
        "video_id", *FRAME_FORMAT_COLUMNS, f"posexplode({valid_frames_expr})"
    )
    return frames.selectExpr(
        "video_id",
        "col.at AS frame_idx",
        "pos AS position",
        *FRAME_FORMAT_COLUMNS,
        "col.frame AS data",
    )


def decode_frames(
    videos: DataFrame,
    load_decoder: Loader[VideoDecoder],
    fps: float = TARGET_FPS,
    max_frames: int | None = None,
) -> DataFrame:
    """Build a frames table from encoded video ``content``, decoding only the planned frames.

    The plan uses the ``num_frames`` and ``average_fps`` columns if present, and the decoder's metadata otherwise.
    Metadata that is unavailable or not a finite number is treated as unknown. Frames that cannot be decoded to an
    image are skipped, as are videos that cannot be opened or whose length cannot be determined.
    """
    get_decoder = per_worker(load_decoder)
    metadata_columns = [name for name in _METADATA_COLUMNS if name in videos.columns]

    def decode(
        content: bytes | None, *metadata_values: float | None
    ) -> Iterator[tuple]:
        video, _ = attempt(get_decoder(), content)
        metadata = {
            name: attempt(getattr, video, name)[0] for name in _METADATA_COLUMNS
        } | dict(zip(metadata_columns, metadata_values))
        frame_count = attempt(len, video)[0] or 0
        planned_indices = _get_planned_indices(
            fps, *map(_finite_or_none, metadata.values())
        )
        valid_indices = takewhile(
            lambda frame_idx: frame_idx < frame_count, planned_indices[:max_frames]
        )
        decoded = (
            (frame_idx, attempt(_get_frame_fields, video, frame_idx)[0])
            for frame_idx in valid_indices
        )
        for position, (frame_idx, frame_fields) in enumerate(
            pair for pair in decoded if pair[1]
        ):
            yield frame_idx, position, *frame_fields

    output_schema = (
        f"frame_idx int, position int, {IMAGE_SCHEMA}, layout string, dtype string"
    )
    return flat_map_rows(
        videos, decode, ["content", *metadata_columns], output_schema, keep=["video_id"]
    )


def _finite_or_none(claim: object) -> float | None:
    number, error = attempt(float, claim)
    return None if error or not math.isfinite(number) else number


def _get_planned_indices(
    fps: float, num_frames: float | None, average_fps: float | None
) -> range:
    """Return the frame indices ``with_sampling_plan`` would select, for metadata only available inside a task."""
    step = max(
        1, int((DEFAULT_SOURCE_FPS if average_fps is None else average_fps) / fps)
    )
    return range(
        0,
        (DEFAULT_NUM_FRAMES if num_frames is None else int(num_frames)) // step * step,
        step,
    )


def _get_frame_fields(video: Sequence[np.ndarray], frame_idx: int) -> tuple:
    frame = video[frame_idx]
    height, width, channels = (*frame.shape, 1) if frame.ndim == 2 else frame.shape
    return height, width, channels, frame.tobytes(), "HWC", frame.dtype.name


def find_videos_without_frames(videos: DataFrame, frames: DataFrame) -> DataFrame:
    """Return ``video_id`` and ``error`` for each video that produced no frames."""
    unmatched_videos = videos.join(
        frames.select("video_id").distinct(), "video_id", "left_anti"
    )
    return unmatched_videos.selectExpr(
        "video_id", "'no planned frame is readable' AS error"
    )
