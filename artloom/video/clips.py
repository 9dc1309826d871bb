"""Assemble frames into clips."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame

from artloom.media.clips import ClipReader, encode_clip, join_clips
from artloom.operators.tasks import Loader, map_ordered_groups, per_worker
from artloom.video.sampling import FRAME_FORMAT_COLUMNS, TARGET_FPS, VideoDecoder

MIN_SECONDS = 5

# Takes a single-pass iterable of ordered frames and the frame rate; returns the encoded clip. It may also provide
# join(clips, fps), which concatenates clips in its own format without re-encoding.
ClipEncoder = Callable[[Iterable[np.ndarray], float], bytes]


class _LosslessEncoder:
    __call__, join = staticmethod(encode_clip), staticmethod(join_clips)


def lossless_encoder() -> ClipEncoder:
    """Return the built-in lossless encoder for preprocessed frames, which needs no video codec."""
    return _LosslessEncoder()


def lossless_decoder() -> VideoDecoder:
    return ClipReader


def assemble_clips(
    frames: DataFrame,
    load_encoder: Loader[ClipEncoder],
    fps: int = TARGET_FPS,
    min_seconds: float = MIN_SECONDS,
) -> DataFrame:
    """Encode one clip per video as ``content``, with its duration and a ``long_enough`` flag.

    Input frames may be in any order. They are streamed to the encoder one at a time, in their stored layout and dtype.
    """
    get_encoder = per_worker(load_encoder)

    def assemble_clip(rows: Iterator[tuple]) -> Iterator[tuple]:
        n_frames = 0

        def iter_frames() -> Iterator[np.ndarray]:
            nonlocal n_frames
            for data, height, width, channels, layout, dtype in rows:
                n_frames += 1
                shape = (
                    (channels, height, width)
                    if layout == "CHW"
                    else (height, width, channels)
                )
                yield np.frombuffer(data, dtype).reshape(shape)

        content = get_encoder()(iter_frames(), fps)
        yield n_frames, content

    clips = map_ordered_groups(
        frames,
        ["video_id"],
        ["frame_idx"],
        assemble_clip,
        ["data", *FRAME_FORMAT_COLUMNS],
        "n_frames bigint, content binary",
    )
    return clips.selectExpr(
        "video_id",
        "n_frames",
        f"{fps} AS fps",
        f"n_frames / {fps} AS duration_s",
        f"n_frames >= {min_seconds * fps} AS long_enough",
        "content",
    )
