"""Per-painting features aggregated from detected boxes."""

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from artloom.functions.text import string_array
from artloom.operators.ranking import with_row_number
from artloom.operators.skew import skew_join
from artloom.paintings.detection import PERSON, deduplicate_boxes
from artloom.sources.scratch import new_scratch_path

# Classes supported by the archive's object detector, in id order.
DETECTOR_CLASSES = (
    "person",
    "bicycle",
    "car",
    "boat",
    "bench",
    "bird",
    "cat",
    "dog",
    "horse",
    "sheep",
    "cow",
    "bear",
    "chair",
    "couch",
    "bed",
    "dining table",
    "book",
    "vase",
    "umbrella",
    "bowl",
    "clock",
    "basket",
    "candle",
    "lantern",
    "jug",
    "fiddle",
    "ladder",
    "mirror",
    "kite",
    "spinning wheel",
)


def index_classes(detections: DataFrame) -> DataFrame:
    """Assign each distinct ``class_name`` a zero-based ``number`` in sorted order. Scales to any number of classes."""
    indexed = with_row_number(
        detections.select("class_name").distinct(), ["class_name"], "number"
    )
    return indexed.selectExpr("class_name", "int(number - 1) AS number")


def sparse_counts(detections: DataFrame, class_index: DataFrame) -> DataFrame:
    """Return total ``boxes`` and sparse ``(number, n)`` ``counts`` per image, ignoring classes not in ``class_index``."""
    counts = (
        deduplicate_boxes(detections, "class_name")
        .groupBy("image_id", "class_name")
        .agg(F.count("*").alias("n"))
    )
    by_image = skew_join(counts, class_index, "class_name").groupBy("image_id")
    return by_image.agg(
        F.expr("sum(n) AS boxes"),
        F.expr("sort_array(collect_list((number, n))) AS counts"),
    )


def with_sparse_features(
    df: DataFrame, size: int, indices: Column, values: Column
) -> DataFrame:
    """Add ``features``, a Spark ML sparse vector, by writing its underlying struct and reading it back as a vector."""
    vector = F.struct(F.lit(0), F.lit(size), indices, values).cast(
        VectorUDT.sqlType().simpleString()
    )
    path = new_scratch_path(df.sparkSession, "features")
    df.withColumn("features", vector).write.parquet(path)
    return df.sparkSession.read.schema(
        StructType([*df.schema]).add("features", VectorUDT())
    ).parquet(path)


def class_counts(detections: DataFrame) -> DataFrame:
    """Count ``boxes`` per image and class. Zero counts are omitted."""
    boxes = deduplicate_boxes(detections, "class_id", "class_name")
    return boxes.groupBy("image_id", "class_id", "class_name").agg(
        F.count("*").alias("boxes")
    )


def aggregate_detections(
    detections: DataFrame, classes: Sequence[str] = ()
) -> DataFrame:
    """Compute ``counts`` (in ``classes`` order), ``persons``, ``boxes`` and ``shown`` for each image with a box."""
    class_position = F.array_position(string_array(classes), F.col("class_name"))
    count_exprs = ", ".join(
        f"count_if(place = {position})" for position in range(1, len(classes) + 1)
    )
    return (
        deduplicate_boxes(detections, "class_name")
        .withColumn("place", class_position)
        .groupBy("image_id")
        .agg(
            F.expr(f"CAST(array({count_exprs}) AS array<bigint>) AS counts"),
            F.expr(f"count_if(class_name = '{PERSON}') AS persons"),
            F.expr("count(*) AS boxes"),
            F.expr("collect_set(class_name) AS shown"),
        )
    )


def class_count_matrix(
    paintings: DataFrame,
    detections: DataFrame,
    classes: Sequence[str] = DETECTOR_CLASSES,
) -> DataFrame:
    """Add a zero-filled count column per class, ``is_person_on_image`` and ``total_objects`` to ``paintings``.

    The total includes people and boxes whose class is not in ``classes``.
    """
    return count_matrix_from_aggregates(
        paintings, aggregate_detections(detections, classes), classes
    )


def count_matrix_from_aggregates(
    paintings: DataFrame, aggregates: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Build ``class_count_matrix`` from precomputed ``aggregate_detections`` output."""
    columns = _count_column_names(
        classes, taken=[*paintings.columns, "is_person_on_image", "total_objects"]
    )
    counts = aggregates.selectExpr(
        "image_id", "struct(counts, persons, boxes) AS _found"
    )
    # Force a sort-merge join: Spark estimates an array as one element and would broadcast the whole count matrix.
    return paintings.join(counts.hint("merge"), "image_id", "left").selectExpr(
        *paintings.columns,
        *(
            f"coalesce(_found.counts[{index}], 0) AS `{name}`"
            for index, name in enumerate(columns)
        ),
        "coalesce(_found.persons > 0, false) AS is_person_on_image",
        "coalesce(_found.boxes, 0) AS total_objects",
    )


def painting_features(paintings: DataFrame, detections: DataFrame) -> DataFrame:
    """Add the ``persons`` and ``boxes`` counts and the set of detected ``classes`` to ``paintings``."""
    return features_from_aggregates(paintings, aggregate_detections(detections))


def features_from_aggregates(paintings: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Build ``painting_features`` from precomputed ``aggregate_detections`` output."""
    return paintings.join(aggregates, "image_id", "left").selectExpr(
        *paintings.columns,
        "coalesce(persons, 0) AS persons",
        "coalesce(boxes, 0) AS boxes",
        "sort_array(coalesce(shown, array())) AS classes",
    )


def _count_column_names(classes: Sequence[str], taken: Sequence[str]) -> Iterator[str]:
    """Yield a column name per class, with underscores for spaces and backticks and a numeric suffix on collision."""
    occurrences = Counter(name.lower() for name in taken)
    for class_name in classes:
        name = class_name.replace(" ", "_").replace("`", "_")
        occurrences[name.lower()] += 1
        yield (
            name
            if occurrences[name.lower()] == 1
            else f"{name}_{occurrences[name.lower()]}"
        )
