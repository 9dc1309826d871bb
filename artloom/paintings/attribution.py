"""Predict which of the top authors made a painting from its detected objects."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from artloom.functions.text import string_array
from artloom.paintings.features import sparse_counts, with_sparse_features
from artloom.sources.tables import run_concurrently, write_table

REGULARIZATION = 0.002
MAX_ITERATIONS = 20


@dataclass(frozen=True)
class AuthorModel:
    """A multinomial logistic regression on a painting's log-transformed box counts per class."""

    regression: LogisticRegressionModel
    authors: Sequence[str]
    classes: DataFrame

    def attribute(self, examples: DataFrame) -> DataFrame:
        """Add ``predicted_author`` and its ``probability`` to the output of ``with_class_counts``."""
        predictions = self.regression.transform(_with_features(examples, self.classes))
        return predictions.select(
            *examples.columns,
            F.get(string_array(self.authors), F.expr("int(prediction)")).alias(
                "predicted_author"
            ),
            F.array_max(vector_to_array(F.col("probability"))).alias("probability"),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        authors = spark.range(1, numPartitions=1).select(
            string_array(self.authors).alias("authors")
        )
        run_concurrently(
            spark,
            lambda: self.regression.save(f"{folder}/regression"),
            lambda: write_table(authors, folder, "authors"),
            lambda: write_table(self.classes, folder, "classes"),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "AuthorModel":
        authors, classes = (
            spark.read.parquet(f"{folder}/{name}") for name in ("authors", "classes")
        )
        return cls(
            LogisticRegressionModel.load(f"{folder}/regression"),
            authors.first().authors,
            classes,
        )


def is_held_out() -> Column:
    """Select a 25% holdout set by file name hash, so that the split is stable when the archive is reloaded."""
    return F.expr("md5(filename) < '4'")


def with_class_counts(
    paintings: DataFrame, detections: DataFrame, classes: DataFrame
) -> DataFrame:
    """Add sparse box ``counts`` for the indexed ``classes``. Paintings without boxes get an empty array."""
    joined = paintings.join(
        sparse_counts(detections, classes).drop("boxes"), "image_id", "left"
    )
    return joined.withColumn("counts", F.coalesce("counts", F.array()))


def train_author_model(
    examples: DataFrame, authors: Sequence[str], classes: DataFrame
) -> AuthorModel:
    """Train on rows from ``with_class_counts`` whose ``author`` is one of ``authors``.

    Duplicate examples are aggregated into one weighted row. One empty painting is added per author as smoothing, so
    that authors without training examples can still be predicted.
    """
    label = F.array_position(string_array(authors), F.col("author")) - 1
    smoothing = examples.sparkSession.range(len(authors), numPartitions=1)
    labelled = examples.select(label.alias("label"), "counts").union(
        smoothing.select("id", F.array())
    )
    weighted = _with_features(
        labelled.groupBy("label", "counts").agg(F.count("*").alias("weight")), classes
    )
    estimator = LogisticRegression(
        family="multinomial",
        weightCol="weight",
        regParam=REGULARIZATION,
        maxIter=MAX_ITERATIONS,
    )
    return AuthorModel(estimator.fit(weighted), list(authors), classes)


def attribution_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the accuracy per true ``author``. The row with a null author holds the overall accuracy."""
    return predictions.rollup("author").agg(
        F.expr("count(*) AS paintings"),
        F.expr("avg(double(predicted_author = author)) AS accuracy"),
    )


def _with_features(examples: DataFrame, classes: DataFrame) -> DataFrame:
    """Add a sparse vector of log-transformed box counts per class, with the total count as the last feature."""
    num_classes = classes.count()
    total_expr = "aggregate(counts.n, 0L, (total, n) -> total + n)"
    values = F.expr(f"transform(array_append(counts.n, {total_expr}), n -> log1p(n))")
    return with_sparse_features(
        examples, num_classes + 1, F.array_append("counts.number", num_classes), values
    )
