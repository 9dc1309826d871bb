"""Report jobs: each aggregates its input once, then writes its tables concurrently."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from artloom.faces import reports as face_reports
from artloom.faces.flatten import flatten_faces
from artloom.paintings import composition
from artloom.paintings.archive import read_descriptions
from artloom.paintings.authors import (
    LEADING_AUTHORS,
    filter_to_top_authors,
    restrict_to_sample,
)
from artloom.paintings.features import (
    features_from_aggregates,
    count_matrix_from_aggregates,
    aggregate_detections,
)
from artloom.sources.scratch import checkpoint
from artloom.sources.tables import run_concurrently, write_table


def write_composition_report(
    spark: SparkSession,
    descriptions_csv: str,
    detections: DataFrame,
    classes: DataFrame,
    output_folder: str,
    num_authors: int = LEADING_AUTHORS,
    sample_size: int | None = None,
) -> dict[str, DataFrame]:
    """Compare the top authors by the objects detected in their paintings, and return the written tables by name.

    If ``sample_size`` is set, the paintings are sampled first and the top authors are selected from the sample.
    """
    descriptions = restrict_to_sample(
        read_descriptions(spark, descriptions_csv), sample_size
    )
    vocabulary = sorted(
        {row.class_name for row in classes.select("class_name").collect()}
    )
    aggregates = checkpoint(aggregate_detections(detections, vocabulary))
    paintings = write_table(
        count_matrix_from_aggregates(descriptions, aggregates, vocabulary),
        output_folder,
        "paintings",
    )
    features = _checkpoint_and_coalesce(
        features_from_aggregates(
            filter_to_top_authors(paintings, num_authors), aggregates
        )
    )
    people = composition.people_by_author(features)
    subjects = people.select("author", "portraits", "landscapes")
    return {"paintings": paintings} | _write_reports(
        spark,
        output_folder,
        top_objects=lambda: composition.top_objects_per_author(
            composition.object_cooccurrence(features, classes)
        ),
        traits=lambda: composition.compare_traits(composition.style_profile(features)),
        people=lambda: people,
        subjects=lambda: subjects.join(composition.category_hits(features), "author"),
        complexity=partial(composition.complexity_by_author, features),
        animals=partial(composition.animal_matrix, features),
    )


def write_face_report(
    face_output: DataFrame, output_folder: str
) -> dict[str, DataFrame]:
    """Flatten a face model's output, write the distributions of emotion, gender and age, and return the tables."""
    faces = write_table(flatten_faces(face_output), output_folder, "faces")
    counts = _checkpoint_and_coalesce(face_reports.count_faces(faces))
    return {"faces": faces} | _write_reports(
        face_output.sparkSession,
        output_folder,
        confidence_histogram=partial(face_reports.confidence_histogram, faces),
        age_histogram=partial(face_reports.age_histogram, counts),
        age_histogram_by_gender=partial(face_reports.age_histogram_by_gender, counts),
        faces_per_crop=partial(face_reports.faces_per_crop, face_output),
        headline=partial(face_reports.headline_figures, faces),
        emotions_by_gender=partial(face_reports.emotion_gender_counts, counts),
        age_box_figures=partial(face_reports.age_box_stats, counts),
        age_density=partial(face_reports.age_density, counts),
        age_bands=partial(face_reports.age_bands, counts),
        emotions=partial(face_reports.emotion_distribution, counts),
        genders=partial(face_reports.gender_distribution, counts),
        mean_ages=partial(face_reports.mean_age_matrix, counts),
        top_emotions=partial(face_reports.top_emotions, counts),
    )


def _checkpoint_and_coalesce(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. If the result has one partition, apply ``coalesce(1)`` so the planner skips shuffles."""
    df = checkpoint(df)
    return df.coalesce(1) if df.rdd.getNumPartitions() == 1 else df


def _write_reports(
    spark: SparkSession, folder: str, **builders: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Both build and write the reports concurrently, since planning a small report takes as long as running it."""

    def write_report(name: str) -> DataFrame:
        return write_table(builders[name](), folder, name)

    return dict(
        zip(
            builders,
            run_concurrently(
                spark, *(partial(write_report, name) for name in builders)
            ),
        )
    )
