"""Aggregate face attributes by painting author, detected object and scene setting.

``faces`` is the output of ``flatten_faces``. Percentages range from 0 to 100 and are null for empty groups.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artloom.faces.flatten import WOMAN
from artloom.functions.numbers import percent
from artloom.operators.skew import skew_join
from artloom.operators.summaries import with_global_stats
from artloom.paintings.authors import paintings_with_author
from artloom.paintings.composition import CATEGORIES, contains_any_class
from artloom.paintings.detection import PERSON


def summarize_faces_by_author(faces: DataFrame, paintings: DataFrame) -> DataFrame:
    """Aggregate paintings with faces by author: counts, percentage of women, mean age and most frequent emotion."""
    return (
        skew_join(faces, paintings_with_author(paintings), "image_id")
        .groupBy("author")
        .agg(
            F.expr("count(DISTINCT image_id) AS paintings"),
            F.expr("count(*) AS faces"),
            F.expr(f"100D * count_if(gender = '{WOMAN}') / count(*) AS women_pct"),
            F.expr("avg(age) AS mean_age"),
            F.expr("mode(emotion, true) AS top_emotion"),
        )
    )


def compute_emotion_by_object(
    faces: DataFrame, detections: DataFrame, classes: DataFrame
) -> DataFrame:
    """Compute the percentage of happy faces in paintings with and without each object class, excluding ``person``."""
    face_counts = _count_happy_faces(faces.filter("emotion IS NOT NULL"))
    image_classes = (
        detections.filter(f"class_name != '{PERSON}'")
        .select("image_id", "class_name")
        .distinct()
    )
    faces_by_class = image_classes.join(face_counts, "image_id").groupBy("class_name")
    faces_by_class = faces_by_class.agg(
        F.sum("faces").alias("faces"), F.sum("happy").alias("happy")
    )
    totals = face_counts.selectExpr(
        "sum(faces) AS all_faces", "sum(happy) AS all_happy"
    )
    report = with_global_stats(
        classes.filter(f"class_name != '{PERSON}'").join(
            faces_by_class, "class_name", "left"
        ),
        totals,
    )
    return report.fillna(0).selectExpr(
        "class_name",
        "faces AS faces_with",
        "all_faces - faces AS faces_without",
        "try_divide(100D * happy, faces) AS happy_pct_with",
        "try_divide(100D * (all_happy - happy), all_faces - faces) AS happy_pct_without",
    )


def summarize_scene_settings(features: DataFrame, faces: DataFrame) -> DataFrame:
    """Aggregate person and face statistics by scene setting.

    The setting (indoor, outdoor, mixed or unknown) is inferred from the detected objects in ``features``.
    """
    indoor = contains_any_class(CATEGORIES["indoor"])
    outdoor = contains_any_class(CATEGORIES["outdoor"])
    setting = (
        F.when(indoor & outdoor, "mixed")
        .when(indoor, "indoor")
        .when(outdoor, "outdoor")
        .otherwise("unknown")
    )
    return (
        features.join(_count_happy_faces(faces), "image_id", "left")
        .groupBy(setting.alias("setting"))
        .agg(
            F.expr("count(*) AS paintings"),
            F.expr("avg(persons) AS mean_people"),
            F.expr("coalesce(sum(faces), 0) AS faces"),
            percent(F.sum("happy"), F.sum("faces")).alias("happy_pct"),
        )
    )


def _count_happy_faces(faces: DataFrame) -> DataFrame:
    return faces.groupBy("image_id").agg(
        F.expr("count(*) AS faces"), F.expr("count_if(emotion = 'happy') AS happy")
    )
