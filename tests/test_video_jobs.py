"""Tests for restyling and assembling clips, verified by decoding the stored output."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from artloom import standins
from artloom.media.clips import ClipReader, encode_clip
from artloom.plans.restyling import write_restyled_clips
from artloom.sources.tables import read_table
from artloom.video.clips import assemble_clips, lossless_decoder, lossless_encoder
from artloom.video.preparation import prepare_frames
from artloom.video.sampling import (
    decode_frames,
    extract_frames,
    plan_frames,
    find_videos_without_frames,
)
from artloom.video.styling import (
    GenerationConfig,
    Prompt,
    Stylist,
    pair_prompts,
    restyle_clips,
    restyle_segments,
    stylize_frames,
)
from tests import brute_force
from tests.compare import assert_rows, collect_sorted_rows, read_table_rows

ENCODED_VIDEO_SCHEMA = (
    "video_id bigint, num_frames int, average_fps double, content binary"
)
FRAMES = list(
    np.random.default_rng(2).integers(0, 256, size=(6, 8, 512, 3), dtype=np.uint8)
)


def test_frame_plans_for_long_videos_have_no_gaps_between_blocks(table):
    videos_df = table(
        ENCODED_VIDEO_SCHEMA, [(1, 20_001, 30.0, None), (2, 4096, 29.97, None)]
    )
    expected = [(1, 2 * n, n, 2) for n in range(10_000)] + [
        (2, n, n, 1) for n in range(4096)
    ]
    assert_rows(plan_frames(videos_df), expected)
    assert plan_frames(videos_df, max_frames=120).count() == 240


def test_videos_without_a_readable_frame_are_reported(spark, folders):
    videos_df = read_table(spark, folders["odd"], "videos")
    assert_rows(
        find_videos_without_frames(videos_df, extract_frames(videos_df)).select(
            "video_id"
        ),
        [(8,), (9,), (10,)],
    )


def test_decoding_skips_corrupt_frames_and_videos(table):
    # Simulated bad input: a clip with a truncated last frame, one with a null frame count, and non-video bytes.
    clip = encode_clip(FRAMES, 15)
    videos_df = table(
        ENCODED_VIDEO_SCHEMA,
        [
            (1, 6, 15.0, clip[:-10]),
            (2, None, 30.0, clip),
            (3, 6, 15.0, b"no clip at all"),
        ],
    )
    frames_df = decode_frames(videos_df, lossless_decoder).select(
        "video_id", "frame_idx", "position", "data"
    )
    expected = [(1, n, n, FRAMES[n].tobytes()) for n in range(5)]
    expected += [(2, 2 * n, n, FRAMES[2 * n].tobytes()) for n in range(3)]
    assert_rows(frames_df, expected)


def test_shuffled_frames_are_assembled_in_order(spark, folders):
    frames_df = prepare_frames(
        extract_frames(read_table(spark, folders["odd"], "videos")), width=None
    ).repartition(5)
    clips_by_id = dict(
        collect_sorted_rows(
            assemble_clips(frames_df, lossless_encoder), "video_id", "content"
        )
    )
    for video in read_table_rows(folders["odd"], "videos"):
        decoded_frames = (
            ClipReader(clips_by_id[video["video_id"]])
            if video["video_id"] in clips_by_id
            else []
        )
        assert [frame.tolist() for frame in decoded_frames] == [
            frame.tolist() for _, frame in brute_force.sample_frames(video)
        ]


def test_model_receives_edge_maps_prompts_seeds_and_settings(spark, table, tmp_path):
    def generate(control, prompt, negative_prompt, seed, settings):
        if (prompt, negative_prompt, settings) != (
            "soft light",
            "blur",
            GenerationConfig(8, 7.5, 1.0),
        ):
            raise RuntimeError(f"refused {prompt}")
        return control // 255 * np.uint8(seed)

    videos_df = table(
        ENCODED_VIDEO_SCHEMA,
        [(1, 2, 15.0, encode_clip(FRAMES, 15)), (2, 0, 15.0, None)],
    )
    positive_prompts = [Prompt("soft light", "soft"), "harsh", "unpaired"]
    style_config = Stylist(lambda: generate, fixed_seed=False)
    manifest_df = write_restyled_clips(
        videos_df,
        positive_prompts,
        ["blur", "warp"],
        str(tmp_path),
        style_config,
        load_decoder=lossless_decoder,
    )
    assert_rows(
        manifest_df.select("video_id", "pos", "status", "n_frames", "name", "error"),
        [
            (1, 0, "ok", 2, "soft_blur_1-0.mp4", None),
            (1, 1, "error", 0, None, "refused harsh"),
            (2, 0, "error", 0, None, "no frame is usable"),
            (2, 1, "error", 0, None, "no frame is usable"),
        ],
    )
    ((content,),) = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "clips")).filter(
            "name = 'soft_blur_1-0.mp4'"
        ),
        "content",
    )
    for frame, source_frame, seed in zip(
        ClipReader(content), FRAMES[:2], (42, 43), strict=True
    ):
        assert np.array_equal(
            frame[..., 0], brute_force.canny(source_frame) // 255 * seed
        )


def test_five_second_clip_requires_75_frames(spark):
    image_exprs = (
        "1 AS height",
        "1 AS width",
        "1 AS channels",
        "'HWC' AS layout",
        "'uint8' AS dtype",
        "X'07' AS data",
    )
    frames_df = spark.range(149).selectExpr(
        "id % 2 AS video_id", "int(id) AS frame_idx", *image_exprs
    )
    clips_df = assemble_clips(frames_df, standins.concatenating_encoder)
    assert_rows(
        clips_df,
        [
            (0, 75, 15, 5.0, True, b"\x07" * 75),
            (1, 74, 15, 74 / 15, False, b"\x07" * 74),
        ],
    )


@pytest.mark.parametrize("failing_step", ["load_model", "load_control"])
def test_failed_frame_is_excluded_from_clip(table, tmp_path, failing_step):
    def fail_on_second_frame(image, *args):
        if image[0, 0, 0] == 20:
            raise RuntimeError("refused")
        return image

    loaders = {
        "load_model": lambda: lambda image, *args: image,
        "load_control": standins.unchanged_control,
    }
    style_config = Stylist(**loaders | {failing_step: lambda: fail_on_second_frame})
    clip = encode_clip(
        [np.full((8, 8, 3), intensity, np.uint8) for intensity in (10, 20, 60)], 15
    )
    videos_df = table("video_files", [(1, clip)])
    manifest_df = write_restyled_clips(
        videos_df,
        ["a"],
        ["b"],
        str(tmp_path),
        style_config,
        load_decoder=lossless_decoder,
        width=16,
    )
    assert_rows(
        manifest_df.select("status", "n_frames", "width", "mean_value"),
        [("ok", 2, 16, 35.0)],
    )
    frames_df = stylize_frames(
        decode_frames(videos_df, lossless_decoder),
        pair_prompts(["a"], ["b"]),
        style_config,
    )
    assert_rows(
        frames_df.select("frame_idx", "error"), [(0, None), (1, "refused"), (2, None)]
    )


def decode_long_video(table):
    clip = encode_clip(
        [np.full((8, 8, 3), intensity, np.uint8) for intensity in range(200)], 15
    )
    return decode_frames(table("video_files", [(1, clip)]), lossless_decoder)


def test_long_video_is_restyled_across_partitions_in_bounded_segments(
    table, monkeypatch
):
    monkeypatch.setattr("artloom.operators.tasks.task_count", lambda df: 8)
    style_config = Stylist(
        standins.style_model, standins.unchanged_control, segment_frames=5
    )
    segments_df = restyle_segments(
        decode_long_video(table),
        pair_prompts(["a"], ["b"]),
        style_config,
        lossless_encoder,
        width=8,
    )
    partition_stats = collect_sorted_rows(
        segments_df.groupBy(F.spark_partition_id()).agg(
            F.sum("n_frames"), F.max("n_frames")
        )
    )
    assert len(partition_stats) >= 6 and all(
        total_frames <= 60 and max_frames == 5
        for _, total_frames, max_frames in partition_stats
    )


@pytest.mark.parametrize("segment_frames", [7, 1000])
def test_segments_merge_into_same_clip_with_any_encoder(table, segment_frames):
    def generate(control, prompt, negative_prompt, seed, settings):
        if control[0, 0, 0] in (*range(10), 100):
            raise RuntimeError("refused")
        return control + np.uint8(seed)

    def collect_restyled_clips(load_encoder) -> list[tuple]:
        clips_df = restyle_clips(
            decode_long_video(table),
            pair_prompts(["a"], ["b"]),
            style_config,
            load_encoder,
            width=8,
        )
        return collect_sorted_rows(
            clips_df, "n_frames", "mean_value", "content", "error"
        )

    style_config = Stylist(
        lambda: generate,
        standins.unchanged_control,
        fixed_seed=False,
        segment_frames=segment_frames,
    )
    expected_frames = [
        np.full((8, 8, 3), (2 * intensity + 42) % 256, np.uint8)
        for intensity in range(10, 200)
        if intensity != 100
    ]
    assert collect_restyled_clips(lossless_encoder) == [
        (189, np.mean(expected_frames), encode_clip(expected_frames, 15), None)
    ]
    assert collect_restyled_clips(standins.concatenating_encoder) == [
        (189, np.mean(expected_frames), np.stack(expected_frames).tobytes(), None)
    ]
    assert collect_restyled_clips(lambda: lambda frames, fps: list(frames)[500]) == [
        (0, None, None, "list index out of range")
    ]


def test_decoding_tolerates_invalid_metadata(table):
    class FakeVideoReader:
        """Fake two-frame video reader that simulates the fault named in its content."""

        def __init__(self, content: bytes):
            self.fault = content.decode()
            self.num_frames = {
                "wordy": "many",
                "endless": float("inf"),
                "fractional": 1.5,
            }.get(self.fault, 2)

        @property
        def average_fps(self) -> float:
            return (
                float("nan") if self.fault == "nan" else 15 / (self.fault != "raising")
            )

        def __len__(self) -> int:
            return -1 if self.fault == "no length" else 2

        def __getitem__(self, index: int) -> object:
            return {"grey": np.zeros((1, 1), np.uint8), "no picture": "text"}.get(
                self.fault, np.zeros((1, 1, 3), "u1")
            )

    expected_counts = {
        "nan": 1,
        "raising": 1,
        "wordy": 2,
        "endless": 2,
        "fractional": 1,
        "grey": 2,
    }
    expected_counts |= {"no length": 0, "no picture": 0}
    frames_df = decode_frames(
        table("video_files", list(enumerate(map(str.encode, expected_counts)))),
        lambda: FakeVideoReader,
    )
    assert_rows(
        frames_df.groupBy("video_id").count(),
        [row for row in enumerate(expected_counts.values()) if row[1]],
    )
