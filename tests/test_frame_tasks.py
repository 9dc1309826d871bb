"""Tests for partitioning during frame preprocessing."""

from artloom.video.preparation import repartition_frames


def test_partition_count_scales_with_output_pixels_not_input_bytes(spark):
    def count_partitions(num_frames: int, width: int | None) -> int:
        frames = spark.range(num_frames, numPartitions=3)
        frames = frames.selectExpr(
            "id DIV 100 AS video_id",
            "id % 100 AS frame_idx",
            "8 AS height",
            "8 AS width",
        )
        return repartition_frames(frames, width).rdd.getNumPartitions()

    assert [
        count_partitions(40_960, 512),
        count_partitions(409_600, 512),
        count_partitions(40_960, None),
    ] == [10, 100, 3]
    assert count_partitions(0, 512) == spark.sparkContext.defaultParallelism
