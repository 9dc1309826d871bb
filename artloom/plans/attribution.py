"""Attribution job: train a classifier for the top authors and evaluate it on held-out paintings."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artloom.paintings.attribution import (
    attribution_accuracy,
    is_held_out,
    train_author_model,
    with_class_counts,
)
from artloom.paintings.authors import (
    LEADING_AUTHORS,
    paintings_with_author,
    top_authors,
)
from artloom.paintings.features import index_classes
from artloom.sources.scratch import checkpoint
from artloom.sources.tables import (
    empty_table,
    materialize,
    run_concurrently,
    write_table,
)

_PREDICTIONS_SCHEMA = (
    "image_id bigint, author string, predicted_author string, probability double"
)


class Attribution(NamedTuple):
    predictions: DataFrame
    accuracy: DataFrame


def train_and_evaluate_attribution(
    paintings: DataFrame,
    detections: DataFrame,
    output_folder: str,
    num_authors: int = LEADING_AUTHORS,
) -> Attribution:
    """Write the ``model`` for ``AuthorModel.load``, and its ``predictions`` and ``accuracy`` on a 25% holdout set."""
    spark = paintings.sparkSession

    def write_results(scored: DataFrame) -> Attribution:
        predictions = write_table(
            scored.drop("filename", "counts"), output_folder, "predictions"
        )
        return Attribution(
            predictions,
            write_table(attribution_accuracy(predictions), output_folder, "accuracy"),
        )

    top_author_rows, classes = run_concurrently(
        spark,
        top_authors(paintings, num_authors).collect,
        lambda: materialize(index_classes(detections), "classes"),
    )
    if not top_author_rows:
        return write_results(empty_table(spark, _PREDICTIONS_SCHEMA))

    author_names = [row.author for row in top_author_rows]
    examples = checkpoint(
        with_class_counts(
            paintings_with_author(paintings).filter(F.col("author").isin(author_names)),
            detections,
            classes,
        )
    )
    model = train_author_model(examples.filter(~is_held_out()), author_names, classes)
    results, _ = run_concurrently(
        spark,
        lambda: write_results(model.attribute(examples.filter(is_held_out()))),
        lambda: model.save(spark, f"{output_folder}/model"),
    )
    return results
