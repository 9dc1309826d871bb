"""Per-author reports on painting composition.

All reports take ``features``: rows of ``painting_features`` with an ``author`` column. In column names, ``peopled``
refers to paintings with at least one detected person. Percentages range from 0 to 100.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from artloom.functions.numbers import percent
from artloom.functions.text import string_array
from artloom.operators.ranking import top_rows_per_group
from artloom.operators.summaries import cross_join_labels, with_group_stats
from artloom.paintings.detection import PERSON

# Detector classes used by the motif categories, the animal report and the style traits.
CATEGORIES = {
    "nature": ("bird", "dog", "horse", "cat", "cow", "sheep", "bear"),
    "indoor": ("chair", "couch", "bed", "dining table", "book"),
    "outdoor": ("boat", "car", "bicycle", "bench"),
}
ANIMALS = ("horse", "dog", "bird", "cat", "cow", "sheep")
TRAIT_CLASSES = {
    "animals": ("horse", "dog", "bird"),
    "interior": ("chair", "dining table", "book"),
    "transport": ("boat", "car", "bicycle"),
}


def contains_any_class(classes: Sequence[str]) -> Column:
    return F.arrays_overlap("classes", string_array(classes))


def default_traits() -> dict[str, Column]:
    """Return the per-painting predicates whose frequencies make up an author's style profile."""
    person_traits = {
        "portrait": F.expr("persons > 0"),
        "multi_figure": F.expr("persons > 2"),
    }
    return person_traits | {
        trait: contains_any_class(classes) for trait, classes in TRAIT_CLASSES.items()
    }


def people_by_author(features: DataFrame) -> DataFrame:
    """Count each author's paintings with people (``portraits``) and without (``landscapes``), and people per portrait."""
    return features.groupBy("author").agg(
        F.expr("count(*) AS paintings"),
        F.expr("count_if(persons > 0) AS portraits"),
        F.expr("count_if(persons = 0) AS landscapes"),
        F.expr("100D * count_if(persons > 0) / count(*) AS peopled_pct"),
        F.expr("coalesce(avg(nullif(persons, 0)), 0) AS mean_people"),
        F.expr("max(persons) AS max_people"),
    )


def complexity_by_author(
    features: DataFrame, simple_up_to: int = 3, medium_up_to: int = 7
) -> DataFrame:
    """Summarize object counts (people included) over each author's paintings with people; zeros if there are none."""
    return (
        features.withColumn("objects", F.expr("if(persons > 0, boxes, NULL)"))
        .groupBy("author")
        .agg(
            F.expr("coalesce(avg(objects), 0) AS mean_objects"),
            F.expr("coalesce(max(objects), 0) AS max_objects"),
            F.expr(f"count_if(objects <= {simple_up_to}) AS simple"),
            F.expr(
                f"count_if(objects > {simple_up_to} AND objects <= {medium_up_to}) AS medium"
            ),
            F.expr(f"count_if(objects > {medium_up_to}) AS complex"),
        )
    )


def category_hits(
    features: DataFrame, categories: Mapping[str, Sequence[str]] = CATEGORIES
) -> DataFrame:
    """Count distinct (painting, class) pairs per author and category: two dogs and a horse in one painting count as 2."""
    hit_counts = (
        F.sum(F.size(F.array_intersect("classes", string_array(classes)))).alias(
            category
        )
        for category, classes in categories.items()
    )
    return features.groupBy("author").agg(*hit_counts)


def object_cooccurrence(features: DataFrame, classes: DataFrame) -> DataFrame:
    """Count, per author, the paintings in which each other class co-occurs with ``person``, including zero counts.

    Authors who have no paintings with people are omitted.
    """
    author_counts = _count_cooccurrences(features).filter("peopled > 0")
    author_classes = cross_join_labels(
        author_counts, classes.filter(f"class_name != '{PERSON}'")
    )
    return author_classes.select(
        "author", "class_id", "class_name", *_cooccurrence_columns("class_name")
    )


def top_objects_per_author(cooccurrence: DataFrame, n: int = 5) -> DataFrame:
    """Return each author's ``n`` most frequent classes from ``object_cooccurrence``, breaking ties by ``class_id``."""
    top = top_rows_per_group(
        cooccurrence, ["author"], [F.desc("paintings"), "class_id"], n
    )
    return top.select("author", "rank", "class_name", "paintings", "pct")


def animal_matrix(features: DataFrame, animals: Sequence[str] = ANIMALS) -> DataFrame:
    """Count, per author, the paintings in which each animal co-occurs with a person; zeros for authors with none."""
    author_animals = _count_cooccurrences(features).withColumn(
        "animal", F.explode(string_array(animals))
    )
    return author_animals.select("animal", "author", *_cooccurrence_columns("animal"))


def style_profile(
    features: DataFrame, traits: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute ``{trait}_pct`` for each trait and the mean box count (``complexity``) over all of an author's paintings."""
    total = F.count("*")
    trait_pcts = (
        percent(F.count_if(condition), total).alias(f"{trait}_pct")
        for trait, condition in (traits or default_traits()).items()
    )
    return features.groupBy("author").agg(
        total.alias("paintings"), *trait_pcts, F.avg("boxes").alias("complexity")
    )


def compare_traits(profile: DataFrame) -> DataFrame:
    """Unpivot the ``style_profile`` of a few authors to one row per author and trait, for use in a heat map.

    ``scaled`` is the trait min-max scaled to 0-100 across authors, or the original value if it is the same for all
    authors. ``grand_mean`` is the mean of all values.
    """
    traits = [
        F.col(name).alias(name.removesuffix("_pct"))
        for name in profile.drop("author", "paintings").columns
    ]
    unpivoted = profile.unpivot(["author", "paintings"], traits, "trait", "value")
    trait_window = Window.partitionBy("trait")
    with_stats = with_group_stats(
        unpivoted, [], F.avg("value").alias("grand_mean")
    ).withColumns(
        {
            "author_rank": F.row_number().over(
                trait_window.orderBy(F.desc("paintings"), "author")
            ),
            "low": F.min("value").over(trait_window),
            "high": F.max("value").over(trait_window),
        }
    )
    scaled_expr = "if(high > low, 100 * (value - low) / (high - low), value) AS scaled"
    return with_stats.selectExpr(
        "author", "trait", "author_rank", "value", scaled_expr, "grand_mean"
    )


def _count_cooccurrences(features: DataFrame) -> DataFrame:
    """Count each author's paintings with people, both in total (``peopled``) and as a map by class (``showing``)."""
    exploded = features.selectExpr(
        "author", "explode_outer(if(persons > 0, classes, NULL)) AS class_name"
    )
    count_map = F.expr(
        "map_from_entries(collect_list((class_name, count)) FILTER (WHERE class_name IS NOT NULL))"
    )
    author_counts = (
        exploded.groupBy("author", "class_name")
        .count()
        .groupBy("author")
        .agg(count_map.alias("showing"))
    )
    return author_counts.withColumn(
        "peopled", F.expr(f"coalesce(try_element_at(showing, '{PERSON}'), 0)")
    )


def _cooccurrence_columns(class_column: str) -> list[Column]:
    count_expr = f"coalesce(try_element_at(showing, {class_column}), 0)"
    return [
        F.expr(f"{count_expr} AS paintings"),
        F.expr(f"100D * {count_expr} / greatest(peopled, 1) AS pct"),
    ]
