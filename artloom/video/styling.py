"""Restyle frames with a user-supplied model, conditioned on a control image and a prompt pair."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, islice, starmap
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from artloom.media.clips import ClipReader, encode_clip
from artloom.media.edges import edge_picture
from artloom.media.pixels import value_sum
from artloom.operators.skew import prepare_build_side
from artloom.operators.tasks import (
    Loader,
    attempt,
    try_call_in_batches,
    map_ordered_groups,
    flat_map_row_batches,
    per_worker,
)
from artloom.sources.tables import materialize
from artloom.video.clips import ClipEncoder
from artloom.video.preparation import (
    MODEL_WIDTH,
    IMAGE_INPUT_COLUMNS,
    PIXELS_PER_TASK,
    estimate_preparation_tasks,
    prepare_image,
    sum_prepared_pixels,
    with_target_size,
)
from artloom.video.sampling import (
    FRAME_FORMAT_COLUMNS,
    IMAGE_SCHEMA,
    TARGET_FPS,
    with_sampling_plan,
)

MAX_CLIP_FRAMES = 120
# To limit skew, a clip is built in a single task only if this many clips of its size fit in the per-task workload.
MIN_CLIPS_PER_TASK = 4


class Prompt(NamedTuple):
    """Prompt text for the model and the short label used in clip names."""

    text: str
    label: str


class GenerationConfig(NamedTuple):
    """Sampler settings passed to the model with every frame."""

    steps: int = 8
    guidance: float = 7.5
    conditioning: float = 1.0


class _Segment(NamedTuple):
    """An encoded clip segment. ``error`` is the encoder's error, or the first frame's error if all frames failed."""

    n_frames: int
    width: int | None
    height: int | None
    value_sum: int
    n_values: int
    content: bytes | None
    error: str | None


_SEGMENT_SCHEMA = "n_frames int, width int, height int, value_sum bigint, n_values bigint, content binary, error string"
_CLIP_SCHEMA = "n_frames bigint, width int, height int, mean_value double, content binary, error string"
_JOB_INPUT_COLUMNS = ("pair", "seed", *IMAGE_INPUT_COLUMNS)

PromptPair = tuple[Prompt, Prompt]
# Converts a frame to the control image that conditions the model.
ControlPreprocessor = Callable[[np.ndarray], np.ndarray]
# Takes the control image, positive and negative prompts, seed and generation config; returns the generated frame.
StyleModel = Callable[[np.ndarray, str, str, int, GenerationConfig], np.ndarray]


def edge_control() -> ControlPreprocessor:
    """Return a preprocessor that conditions the model on the frame's edge map."""
    return edge_picture


@dataclass(frozen=True)
class Stylist:
    """Restyling settings. A fixed seed keeps a clip's style consistent; otherwise the seed increments per frame.

    A model with a ``batch`` method receives up to ``batch_frames`` frames per call. Clips are restyled and encoded in
    segments of at most ``segment_frames`` consecutive frames.
    """

    load_model: Loader[StyleModel]
    load_control: Loader[ControlPreprocessor] = edge_control
    seed: int = 42
    fixed_seed: bool = True
    generation: GenerationConfig = GenerationConfig()
    batch_frames: int = 8
    segment_frames: int = 32

    def frame_seed(self) -> Column:
        """Return the seed column. Offsets use ``position`` rather than frame index, so skipped frames leave no gaps."""
        return F.expr(
            f"{self.seed}L" if self.fixed_seed else f"{self.seed}L + position"
        )


def pair_prompts(
    positives: Sequence[Prompt | str], negatives: Sequence[Prompt | str]
) -> list[PromptPair]:
    """Pair prompts by position, dropping unmatched ones. A plain string is used as both text and label."""
    prompt_lists = (
        [
            Prompt(prompt, prompt) if isinstance(prompt, str) else prompt
            for prompt in prompts
        ]
        for prompts in (positives, negatives)
    )
    return list(zip(*prompt_lists))


def plan_style_jobs(
    videos: DataFrame,
    pairs: Sequence[PromptPair],
    fps: int = TARGET_FPS,
    max_frames: int | None = MAX_CLIP_FRAMES,
) -> DataFrame:
    """Return one row per video and prompt pair ``pos``, with the pair's labels and the ``planned_frames`` count."""
    jobs = with_sampling_plan(videos, fps, max_frames).select(
        "video_id", "planned_frames", F.posexplode(_build_label_array(pairs))
    )
    return jobs.selectExpr(
        "video_id", "pos", "col[0] AS positive", "col[1] AS negative", "planned_frames"
    )


def build_clip_name(pairs: Sequence[PromptPair]) -> Column:
    """Build ``{positive}_{negative}_{video_id}-{pos}.mp4``, a deterministic name unique per video and prompt pair."""
    return F.concat(
        F.array_join(F.get(_build_label_array(pairs), "pos"), "_"),
        F.expr("concat('_', video_id, '-', pos, '.mp4')"),
    )


def stylize_frames(
    frames: DataFrame,
    pairs: Sequence[PromptPair],
    stylist: Stylist,
    width: int | None = None,
) -> DataFrame:
    """Return a frames table restyled for each pair ``pos``, with its ``seed``. Rows with an ``error`` have null ``data``.

    Frames are processed independently. Preparation and control preprocessing run once per frame for all pairs.
    """
    get_preprocessor = per_worker(stylist.load_control)
    get_model = per_worker(stylist.load_model)

    def iter_requests(
        preprocessor: ControlPreprocessor, rows: Sequence[tuple]
    ) -> Iterator[tuple]:
        for seed, *inputs in rows:
            control_image, error = attempt(preprocessor, prepare_image(inputs))
            yield from (
                (_build_request(control_image, pair, seed, stylist), error)
                for pair in pairs
            )

    def stylize_batch(rows: Sequence[tuple]) -> Iterator[list[tuple]]:
        results = try_call_in_batches(
            get_model(),
            iter_requests(get_preprocessor(), rows),
            _as_frame,
            stylist.batch_frames,
        )
        for _ in rows:
            yield [
                (
                    (pos, None, None, None, None, error)
                    if error
                    else (pos, *frame.shape, frame.tobytes(), None)
                )
                for pos, (frame, error) in enumerate(islice(results, len(pairs)))
            ]

    seeded_frames = with_target_size(
        frames.withColumn("seed", stylist.frame_seed()), width
    )
    output_schema = f"pos int, {IMAGE_SCHEMA}, error string"
    passthrough_columns = ["video_id", "frame_idx", "position", "seed"]
    styled_frames = flat_map_row_batches(
        seeded_frames,
        stylize_batch,
        ["seed", *IMAGE_INPUT_COLUMNS],
        output_schema,
        passthrough_columns,
    )
    return styled_frames.selectExpr("*", "'HWC' AS layout", "'uint8' AS dtype")


def restyle_clips(
    frames: DataFrame,
    pairs: Sequence[PromptPair],
    stylist: Stylist,
    load_encoder: Loader[ClipEncoder],
    fps: int = TARGET_FPS,
    width: int = MODEL_WIDTH,
) -> DataFrame:
    """Return one clip per video and pair ``pos``: its ``content``, ``name``, size and ``mean_value``, or an ``error``.

    Clips long enough to cause stragglers go through ``restyle_segments`` and ``concat_segments``, which distributes
    inference across tasks. Other clips run both steps in one task to avoid shuffling their segments. Frames that fail
    control preprocessing or inference are skipped; a clip is an error only if it has no frames or encoding fails.
    ``frames`` is materialized once in the scratch directory.
    """
    frames = materialize(
        frames.select("video_id", "position", "data", *FRAME_FORMAT_COLUMNS), "frames"
    )
    long_video_ids = prepare_build_side(
        _find_long_videos(frames, pairs, stylist, width)
    )
    short_video_frames, long_video_frames = (
        frames.join(long_video_ids, "video_id", how)
        for how in ("left_anti", "left_semi")
    )
    num_short_tasks, num_long_tasks = (
        len(pairs) * estimate_preparation_tasks(df, width)
        for df in (short_video_frames, long_video_frames)
    )
    jobs = _build_frame_jobs(short_video_frames, pairs, stylist, width)
    build_clip = _make_clip_builder(pairs, stylist, load_encoder, fps)
    input_columns = ["segment", *_JOB_INPUT_COLUMNS]
    clips = map_ordered_groups(
        jobs,
        ["video_id", "pos"],
        ["position"],
        build_clip,
        input_columns,
        _CLIP_SCHEMA,
        num_short_tasks,
    )
    if num_long_tasks:
        segments = restyle_segments(
            long_video_frames, pairs, stylist, load_encoder, fps, width, num_long_tasks
        )
        clips = concat_segments(segments, load_encoder, fps, num_long_tasks).union(
            clips
        )
    return clips.withColumn("name", F.when(F.isnull("error"), build_clip_name(pairs)))


def restyle_segments(
    frames: DataFrame,
    pairs: Sequence[PromptPair],
    stylist: Stylist,
    load_encoder: Loader[ClipEncoder],
    fps: int = TARGET_FPS,
    width: int = MODEL_WIDTH,
    min_tasks: int = 1,
) -> DataFrame:
    """Return one short clip per video, pair ``pos`` and ``segment`` of up to ``stylist.segment_frames`` frames.

    Frames stream through preparation, restyling and encoding in one stage, so upscaled frames are never shuffled or
    stored uncompressed. Segments use the encoder's format if it has a ``join`` method, and a lossless format otherwise.
    """
    jobs = _build_frame_jobs(frames, pairs, stylist, width)
    restyle = _make_segment_restyler(pairs, stylist, load_encoder, fps)
    group_keys = ["video_id", "pos", "segment"]
    return map_ordered_groups(
        jobs,
        group_keys,
        ["position"],
        restyle,
        _JOB_INPUT_COLUMNS,
        _SEGMENT_SCHEMA,
        min_tasks,
    )


def concat_segments(
    segments: DataFrame,
    load_encoder: Loader[ClipEncoder],
    fps: int = TARGET_FPS,
    min_tasks: int = 1,
) -> DataFrame:
    """Concatenate the output of ``restyle_segments`` by streaming it to the encoder in order. Runs no inference."""
    concat = _make_segment_concatenator(load_encoder, fps)
    return map_ordered_groups(
        segments,
        ["video_id", "pos"],
        ["segment"],
        concat,
        _Segment._fields,
        _CLIP_SCHEMA,
        min_tasks,
    )


def _find_long_videos(
    frames: DataFrame, pairs: Sequence[PromptPair], stylist: Stylist, width: int
) -> DataFrame:
    """Return the ``video_id`` of each video whose clips span multiple segments and are too large for one task."""
    frames_by_video = with_target_size(frames, width).groupBy("video_id")
    sizes = frames_by_video.agg(
        sum_prepared_pixels().alias("pixels"), F.max("position").alias("last")
    )
    sizes = materialize(sizes, "video-sizes")
    parallelism = frames.sparkSession.sparkContext.defaultParallelism
    task_pixel_budget = sizes.select(
        F.least(F.sum("pixels") / parallelism * len(pairs), F.lit(PIXELS_PER_TASK))
    ).scalar()
    is_long = (F.col("last") >= stylist.segment_frames) & (
        F.col("pixels") * MIN_CLIPS_PER_TASK > task_pixel_budget
    )
    return sizes.filter(is_long).select("video_id")


def _build_frame_jobs(
    frames: DataFrame, pairs: Sequence[PromptPair], stylist: Stylist, width: int
) -> DataFrame:
    seeded_frames = with_target_size(frames, width).select(
        "*", stylist.frame_seed().alias("seed"), F.posexplode(_build_label_array(pairs))
    )
    return seeded_frames.selectExpr(
        "*", "pos AS pair", f"position DIV {stylist.segment_frames} AS segment"
    )


def _make_clip_builder(
    pairs: Sequence[PromptPair],
    stylist: Stylist,
    load_encoder: Loader[ClipEncoder],
    fps: int,
) -> Callable:
    """Return a function that builds a clip row from the ``segment`` and ``_JOB_INPUT_COLUMNS`` of all its frames."""
    restyle = _make_segment_restyler(pairs, stylist, load_encoder, fps)
    concat = _make_segment_concatenator(load_encoder, fps)
    get_encoder = per_worker(load_encoder)

    def build_clip(rows: Iterator[tuple]) -> Iterator[tuple]:
        segment_groups = groupby(rows, lambda row: row[0])
        segments = chain.from_iterable(
            restyle(row[1:] for row in group) for _, group in segment_groups
        )
        # An encoder with a join method must finish encoding all segments first. Lossless segments are streamed, but the
        # first is computed eagerly so that a model loading error fails the job rather than just the clip.
        prefetched = (
            list(segments) if hasattr(get_encoder(), "join") else [next(segments)]
        )
        return concat(chain(prefetched, segments))

    return build_clip


def _make_segment_restyler(
    pairs: Sequence[PromptPair],
    stylist: Stylist,
    load_encoder: Loader[ClipEncoder],
    fps: int,
) -> Callable:
    """Return a function that builds a restyled segment from the ``_JOB_INPUT_COLUMNS`` of consecutive frames."""
    get_preprocessor, get_model, get_encoder = map(
        per_worker, (stylist.load_control, stylist.load_model, load_encoder)
    )

    def restyle(rows: Iterator[tuple]) -> Iterator[_Segment]:
        preprocessor = get_preprocessor()
        model = get_model()
        value_sums = []
        shapes = []
        frame_errors = []

        def prepare_request(pos: int, seed: int, *inputs: object) -> tuple:
            return _build_request(
                preprocessor(prepare_image(inputs)), pairs[pos], seed, stylist
            )

        def iter_styled_frames() -> Iterator[np.ndarray]:
            requests = (attempt(prepare_request, *row) for row in rows)
            for frame, frame_error in try_call_in_batches(
                model, requests, _as_frame, stylist.batch_frames
            ):
                if frame_error:
                    frame_errors.append(frame_error)
                else:
                    value_sums.append(value_sum(frame))
                    shapes.append(frame.shape)
                    yield frame

        content, error = attempt(
            get_encoder() if hasattr(get_encoder(), "join") else encode_clip,
            iter_styled_frames(),
            fps,
        )
        if shapes:
            height, width = shapes[0][:2]
            yield _Segment(
                len(shapes),
                width,
                height,
                sum(value_sums),
                sum(map(math.prod, shapes)),
                content,
                error,
            )
        else:
            yield _Segment(
                0, None, None, 0, 0, None, frame_errors[0] if frame_errors else error
            )

    return restyle


def _make_segment_concatenator(load_encoder: Loader[ClipEncoder], fps: int) -> Callable:
    """Return a function that concatenates a clip's segments into a single clip row."""
    get_encoder = per_worker(load_encoder)

    def concat(rows: Iterator[tuple]) -> Iterator[tuple]:
        nonempty_segments, segment_errors = [], []

        def iter_contents() -> Iterator[bytes]:
            for segment in starmap(_Segment, rows):
                if not segment.n_frames:
                    segment_errors.append(segment.error)
                    continue
                nonempty_segments.append(segment._replace(content=None))
                if segment.error:
                    raise RuntimeError(segment.error)
                yield segment.content

        if hasattr(get_encoder(), "join"):
            content, error = attempt(get_encoder().join, iter_contents(), fps)
        else:
            content, error = attempt(
                get_encoder(),
                chain.from_iterable(map(ClipReader, iter_contents())),
                fps,
            )
        if nonempty_segments and not error:
            frame_counts, widths, heights, value_sums, value_counts, _, _ = zip(
                *nonempty_segments
            )
            yield sum(frame_counts), widths[0], heights[0], sum(value_sums) / sum(
                value_counts
            ), content, None
        else:
            yield 0, None, None, None, None, (
                segment_errors[0] if segment_errors and not nonempty_segments else error
            )

    return concat


def _build_label_array(pairs: Sequence[PromptPair]) -> Column:
    return F.lit(
        [[positive.label, negative.label] for positive, negative in pairs]
    ).cast("array<array<string>>")


def _build_request(
    control_image: np.ndarray, pair: PromptPair, seed: int, stylist: Stylist
) -> tuple:
    positive, negative = pair
    return control_image, positive.text, negative.text, seed, stylist.generation


def _as_frame(generated: object) -> np.ndarray:
    return np.atleast_3d(np.asarray(generated, np.uint8))
