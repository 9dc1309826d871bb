"""Video restyling job: generate one restyled clip for every video and prompt pair."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artloom.operators.tasks import Loader
from artloom.sources.tables import write_table
from artloom.video.clips import ClipEncoder, lossless_encoder
from artloom.video.preparation import MODEL_WIDTH
from artloom.video.sampling import (
    TARGET_FPS,
    VideoDecoder,
    decode_frames,
    extract_frames,
)
from artloom.video.styling import (
    MAX_CLIP_FRAMES,
    Prompt,
    Stylist,
    pair_prompts,
    restyle_clips,
)


def write_restyled_clips(
    videos: DataFrame,
    positive_prompts: Sequence[Prompt | str],
    negative_prompts: Sequence[Prompt | str],
    output_folder: str,
    style_config: Stylist,
    load_encoder: Loader[ClipEncoder] = lossless_encoder,
    load_decoder: Loader[VideoDecoder] | None = None,
    fps: int = TARGET_FPS,
    max_frames: int | None = MAX_CLIP_FRAMES,
    width: int = MODEL_WIDTH,
) -> DataFrame:
    """Write each clip with its ``name`` to the ``clips`` table, then write and return ``clip_list``.

    Each clip contains the first ``max_frames`` sampled frames (all of them if None), resized to ``width``. The list has
    one row per video and prompt pair, with ``status`` set to ``error`` if no usable frames remain. ``videos`` must have
    decoded ``frames``, or encoded ``content`` if ``load_decoder`` is provided.
    """
    prompt_pairs = pair_prompts(positive_prompts, negative_prompts)
    if load_decoder:
        frames = decode_frames(videos, load_decoder, fps, max_frames)
    else:
        frames = extract_frames(videos, fps, max_frames)
    clips = write_table(
        restyle_clips(frames, prompt_pairs, style_config, load_encoder, fps, width),
        output_folder,
        "clips",
    )
    expected_clips = videos.select(
        "video_id", F.posexplode(F.array_repeat(F.lit(0), len(prompt_pairs)))
    )
    results = expected_clips.join(clips.drop("content"), ["video_id", "pos"], "left")
    clip_list = results.selectExpr(
        "video_id",
        "pos",
        "if(n_frames > 0, 'ok', 'error') AS status",
        "coalesce(n_frames, 0) AS n_frames",
        f"nullif(n_frames, 0) / {fps} AS duration_s",
        *("width", "height", "mean_value", "name"),
        "if(n_frames IS NULL, 'no frame is usable', error) AS error",
    )
    return write_table(clip_list, output_folder, "clip_list")
