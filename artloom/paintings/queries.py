"""Predefined painting archive queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from artloom import standins
from artloom.paintings import (
    authors,
    clustering,
    composition,
    detection,
    features,
    geometry,
)
from artloom.sources.scratch import new_scratch_path
from artloom.sources.tables import (
    read_table,
    ensure_parallelism,
    write_table,
    write_tables,
)


def sample_paintings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a reproducible sample of 250 paintings with per-author counts."""
    return authors.sample_paintings(read_table(spark, sf_dir, "paintings"))


def author_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all authors by number of paintings."""
    return authors.author_counts(read_table(spark, sf_dir, "paintings"))


def top_authors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five authors, who are compared in the composition reports."""
    return authors.top_authors(read_table(spark, sf_dir, "paintings"))


def detect_objects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stub detector over all images, write the boxes and each image's status, and return the boxes."""
    output_dir = new_scratch_path(spark, "detections")
    paintings = ensure_parallelism(read_table(spark, sf_dir, "paintings"), "image_id")
    results = write_table(
        detection.run_detector(paintings, standins.detector), output_dir, "findings"
    )
    boxes = detection.with_class_ids(
        detection.select_boxes(results), read_table(spark, sf_dir, "detector_classes")
    )
    return write_tables(
        output_dir, detections=boxes, picture_status=detection.get_image_status(results)
    )["detections"]


def class_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count boxes per image and class."""
    return features.class_counts(read_table(spark, sf_dir, "detections"))


def class_count_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every painting with one count column per detector class."""
    paintings = read_table(spark, sf_dir, "paintings").select("image_id", "eng_author")
    return features.class_count_matrix(
        paintings, read_table(spark, sf_dir, "detections")
    )


def image_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every painting with its person count, box count and detected classes."""
    paintings = read_table(spark, sf_dir, "paintings").select("image_id", "eng_author")
    return features.painting_features(
        paintings, read_table(spark, sf_dir, "detections")
    )


def people_by_author(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return portrait and landscape counts and people per portrait for the top authors."""
    return composition.people_by_author(_top_author_features(spark, sf_dir))


def object_cooccurrence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count how often each class co-occurs with people in the top authors' paintings."""
    return _top_author_cooccurrence(spark, sf_dir).drop("class_id")


def top_objects_per_author(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five classes that most often co-occur with people for each top author."""
    return composition.top_objects_per_author(_top_author_cooccurrence(spark, sf_dir))


def category_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count nature, indoor and outdoor motifs for the top authors."""
    return composition.category_hits(_top_author_features(spark, sf_dir))


def complexity_by_author(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize object counts in the top authors' paintings with people."""
    return composition.complexity_by_author(_top_author_features(spark, sf_dir))


def animal_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count how often each animal co-occurs with people for each top author."""
    return composition.animal_matrix(_top_author_features(spark, sf_dir))


def style_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the six style traits for every author in the archive."""
    paintings = authors.paintings_with_author(read_table(spark, sf_dir, "paintings"))
    return composition.style_profile(
        features.painting_features(paintings, read_table(spark, sf_dir, "detections"))
    )


def people_with_objects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the people who hold or touch an object of each class."""
    classes = read_table(spark, sf_dir, "detector_classes")
    return geometry.people_with_objects(
        read_table(spark, sf_dir, "detections"), classes
    )


def overlapping_person_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group person boxes that are likely duplicate detections of the same figure."""
    return geometry.group_overlapping_boxes(read_table(spark, sf_dir, "detections"))


def cluster_compositions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit eight composition clusters, write their means and sizes, and return each painting's cluster."""
    paintings = read_table(spark, sf_dir, "paintings")
    detections = read_table(spark, sf_dir, "detections")
    result = clustering.cluster_compositions(paintings, detections)
    write_table(result.clusters, new_scratch_path(spark, "compositions"), "clusters")
    return result.members


def _top_author_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    paintings = authors.filter_to_top_authors(read_table(spark, sf_dir, "paintings"))
    return features.painting_features(
        paintings, read_table(spark, sf_dir, "detections")
    )


def _top_author_cooccurrence(spark: SparkSession, sf_dir: str) -> DataFrame:
    classes = read_table(spark, sf_dir, "detector_classes")
    return composition.object_cooccurrence(_top_author_features(spark, sf_dir), classes)
