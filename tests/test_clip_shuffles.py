"""Tests for shuffle behavior in video restyling."""

import numpy as np
import pytest
from pyspark import TaskContext

from artloom import standins
from artloom.media.clips import encode_clip
from artloom.video.clips import lossless_encoder
from artloom.video.styling import Stylist, pair_prompts, restyle_clips
from tests.compare import assert_rows, collect_sorted_rows
from tests.inspection import settings, stages_of

FRAMES_SCHEMA = """
    video_id bigint, position int, height int, width int, channels int, layout string, dtype string, data binary"""


def test_short_video_clips_are_not_shuffled(spark, table):
    rng = np.random.default_rng(5)
    frame_counts = {1: 4, 2: 4, 3: 4, 4: 4, 5: 4, 6: 5}
    rows = [
        (video_id, pos, 8, 8, 3, "HWC", "uint8", rng.bytes(192))
        for video_id in frame_counts
        for pos in range(frame_counts[video_id])
    ]
    config = Stylist(standins.style_model, standins.unchanged_control, segment_frames=4)
    with stages_of(spark) as stages:
        clips = restyle_clips(
            table(FRAMES_SCHEMA, rows),
            pair_prompts(["a"], ["b"]),
            config,
            lossless_encoder,
        )
        clips = collect_sorted_rows(clips, "video_id", "n_frames", "content")
    assert sorted(clip[:2] for clip in clips) == sorted(frame_counts.items())
    assert (
        sum(stage.shuffleWriteBytes() for stage in stages)
        < sum(len(clip[2]) for clip in clips) / 2
    )


def noise(frame_counts: dict[int, int], side: int) -> list[tuple]:
    rng = np.random.default_rng(5)
    frame_format = (side, side, 3, "HWC", "uint8")
    return [
        (video_id, pos, *frame_format, rng.bytes(3 * side**2))
        for video_id in frame_counts
        for pos in range(frame_counts[video_id])
    ]


def test_many_videos_shuffle_frames_once_without_shuffling_segments(spark, table):
    rows = noise(dict.fromkeys(range(20), 6), side=64)
    config = Stylist(standins.style_model, standins.unchanged_control, segment_frames=2)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), stages_of(
        spark
    ) as stages:
        clips = restyle_clips(
            table(FRAMES_SCHEMA, rows),
            pair_prompts(["a"], ["b"]),
            config,
            lossless_encoder,
            width=64,
        )
        assert_rows(
            clips.select("video_id", "n_frames"),
            [(video_id, 6) for video_id in range(20)],
        )
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 1.2 * sum(
        len(row[-1]) for row in rows
    )


@pytest.mark.parametrize(
    ("others", "pixels_per_task"), [(20, 1 << 30), (100, 1 << 21)], ids=["few", "many"]
)
def test_only_skewed_video_is_split_across_tasks(
    table, monkeypatch, others, pixels_per_task
):
    def fill_with_partition_id(control, *args):
        return np.full_like(control, TaskContext.get().partitionId())

    monkeypatch.setattr("artloom.video.styling.PIXELS_PER_TASK", pixels_per_task)
    frames = table(
        FRAMES_SCHEMA, noise(dict.fromkeys(range(others), 6) | {-1: 40}, side=8)
    )
    config = Stylist(
        lambda: fill_with_partition_id, standins.unchanged_control, segment_frames=2
    )
    clips = restyle_clips(
        frames,
        pair_prompts(["a"], ["b"]),
        config,
        standins.concatenating_encoder,
        width=8,
    )
    assert [
        video_id
        for video_id, content in collect_sorted_rows(clips, "video_id", "content")
        if len(set(content)) > 1
    ] == [-1]


@pytest.mark.parametrize(
    "load_encoder", [lossless_encoder, lambda: encode_clip], ids=["joining", "plain"]
)
def test_single_task_clips_preserve_null_ids_duplicates_and_errors(table, load_encoder):
    def generate(control, *args):
        if control[0, 0, 0] >= 100:
            raise RuntimeError(f"refused {control[0, 0, 0]}")
        return control

    def build_expected_clip(*shades: int) -> tuple:
        return (
            len(shades),
            encode_clip([np.full((8, 8, 3), shade, np.uint8) for shade in shades], 15),
            None,
        )

    regular_videos = [
        (video_id, [1, 2, 3, 4, 5]) for video_id in (None, *range(10, 30))
    ]
    videos = [
        *regular_videos,
        (1, [1, 2, 3]),
        (1, [1, 2, 3]),
        (2, [100, 101, 3, 102, 5]),
        (3, [100, 101, 102]),
    ]
    rows = [
        (video_id, pos, 8, 8, 3, "HWC", "uint8", bytes([shade]) * 192)
        for video_id, shades in videos
        for pos, shade in enumerate(shades)
    ]
    config = Stylist(lambda: generate, standins.unchanged_control, segment_frames=2)
    clips = restyle_clips(
        table(FRAMES_SCHEMA, rows[::-1]),
        pair_prompts(["a"], ["b"]),
        config,
        load_encoder,
        width=8,
    )
    expected = [
        (video_id, *build_expected_clip(*shades)) for video_id, shades in regular_videos
    ]
    expected += [
        (1, *build_expected_clip(1, 1, 2, 2, 3, 3)),
        (2, *build_expected_clip(3, 5)),
        (3, 0, None, "refused 100"),
    ]
    assert_rows(clips.select("video_id", "n_frames", "content", "error"), expected)


@pytest.mark.parametrize(
    "load_encoder",
    [lossless_encoder, standins.concatenating_encoder],
    ids=["joining", "plain"],
)
def test_model_load_error_fails_job(table, load_encoder):
    def load_model():
        raise OSError("no weights")

    frames = table(FRAMES_SCHEMA, noise({1: 2}, side=8))
    config = Stylist(load_model, standins.unchanged_control)
    with pytest.raises(Exception, match="no weights"):
        restyle_clips(
            frames, pair_prompts(["a"], ["b"]), config, load_encoder, width=8
        ).collect()
