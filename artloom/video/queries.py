"""Predefined video queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from artloom import standins
from artloom.sources.scratch import new_scratch_path
from artloom.sources.tables import read_table, ensure_parallelism, write_table
from artloom.video import clips, preparation, sampling, styling

# Target styles and artifacts to avoid.
POSITIVE_PROMPTS = ("atmosphere", "noir", "retrofuturism")
NEGATIVE_PROMPTS = ("blured", "distorted")


def style_jobs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the style transfer jobs for all videos and prompt pairs, with each job's frame count."""
    prompt_pairs = styling.pair_prompts(POSITIVE_PROMPTS, NEGATIVE_PROMPTS)
    return styling.plan_style_jobs(read_table(spark, sf_dir, "videos"), prompt_pairs)


def plan_frames(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the frames to sample from each video at 15 frames per second."""
    return sampling.plan_frames(read_table(spark, sf_dir, "videos"))


def resize_geometry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each video's model input size, excluding videos that would resize to zero height."""
    sizes = read_table(spark, sf_dir, "videos").select("video_id", "height", "width")
    return preparation.with_target_size(sizes, preparation.MODEL_WIDTH)


def extract_frames(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the sampled frames, record videos with no frames, and return each written frame's size and checksum."""
    folder = new_scratch_path(spark, "frames")
    videos = read_table(spark, sf_dir, "videos")
    frames = write_table(sampling.extract_frames(videos), folder, "frames")
    write_table(
        sampling.find_videos_without_frames(videos, frames), folder, "failed_videos"
    )
    return frames.selectExpr(
        "video_id",
        "frame_idx",
        "position",
        "bigint(length(data)) AS n_bytes",
        "md5(data) AS frame_md5",
    )


def decode_frames(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode and write the planned frames, record videos with no frames, and return each frame's checksum."""
    folder = new_scratch_path(spark, "frames")
    videos = read_table(spark, sf_dir, "video_files")
    decoded = sampling.decode_frames(
        ensure_parallelism(videos, "video_id"), standins.run_length_decoder
    )
    frames = write_table(decoded, folder, "frames")
    write_table(
        sampling.find_videos_without_frames(videos, frames), folder, "failed_videos"
    )
    return frames.selectExpr(
        "video_id", "frame_idx", "position", "width", "height", "md5(data) AS pixel_md5"
    )


def prepare_frames(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return size and brightness statistics for each sampled frame after preprocessing."""
    return preparation.compute_frame_statistics(
        _frames(spark, sf_dir, preparation.MODEL_WIDTH)
    )


def frame_edge_maps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the edge pixel count and checksum of each sampled frame's edge map."""
    edge_maps = preparation.compute_edge_maps(_frames(spark, sf_dir))
    return edge_maps.selectExpr(
        "video_id", "frame_idx", "edge_pixels", "md5(edges) AS edge_md5"
    )


def stylize_frames(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stylize the sampled frames with the stub model and consecutive seeds, write them, and return their checksums."""
    config = styling.Stylist(
        standins.style_model, standins.unchanged_control, fixed_seed=False
    )
    prompt_pairs = styling.pair_prompts(POSITIVE_PROMPTS, NEGATIVE_PROMPTS)
    styled = styling.stylize_frames(_frames(spark, sf_dir), prompt_pairs, config)
    written = write_table(styled, new_scratch_path(spark, "frames"), "restyled_frames")
    return written.selectExpr(
        "video_id", "pos", "frame_idx", "seed", "md5(data) AS pixel_md5"
    )


def assemble_clips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble the sampled frames into one clip per video, write the clips, and return their lengths and checksums."""
    frames = sampling.extract_frames(read_table(spark, sf_dir, "videos"))
    assembled = clips.assemble_clips(frames, standins.concatenating_encoder)
    written = write_table(assembled, new_scratch_path(spark, "clips"), "clips")
    return written.selectExpr("* EXCEPT (content)", "md5(content) AS clip_md5")


def _frames(spark: SparkSession, sf_dir: str, width: int | None = None) -> DataFrame:
    return preparation.repartition_frames(
        sampling.extract_frames(read_table(spark, sf_dir, "videos")), width
    )
