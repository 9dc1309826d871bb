"""Toxicity scoring with a bidirectional recurrent network trained on labeled documents."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from artloom.llm.texts import map_text_column
from artloom.llm.window_classifier import WindowClassifier

TOXICITY_THRESHOLD = 0.5


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 2000,
    sample_bytes: int = 4 << 20,
) -> WindowClassifier:
    """Fit the classifier on the ``text`` of documents whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    Samples up to ``sample_rows`` documents per class in order of id hash, stopping once the class reaches
    ``sample_bytes`` of text. The sample, and therefore the model, is independent of partitioning.

    Null ids, labels and texts are dropped, texts are deduplicated within each class, and ids with conflicting labels
    are treated as toxic. If either class is empty, the model predicts nothing as toxic. Other columns are ignored.
    """
    doc_labels = labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)").groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg(F.expr("max(int(toxic)) = 1 AS is_toxic"))
    doc_labels = doc_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).withColumn("draw", F.xxhash64("doc_id"))
    toxic, clean = (
        doc_labels.filter(cond).orderBy("draw").limit(sample_rows)
        for cond in ("is_toxic", "NOT is_toxic")
    )
    sampled_labels = toxic.union(clean)
    texts = (
        docs.select("doc_id", "text")
        .filter("text IS NOT NULL")
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    texts = texts.groupBy("is_toxic", "text").agg(F.min("draw").alias("draw"))
    text_bytes = F.octet_length("text")
    preceding_bytes = (
        F.sum(text_bytes).over(Window.partitionBy("is_toxic").orderBy("draw", "text"))
        - text_bytes
    )
    sample = (
        texts.withColumn("before", preceding_bytes)
        .filter(F.col("before") < sample_bytes)
        .toArrow()
    )
    sample = sample.sort_by(
        [("is_toxic", "ascending"), ("draw", "ascending"), ("before", "ascending")]
    )
    return WindowClassifier.fit(
        sample["text"].combine_chunks(), np.asarray(sample["is_toxic"], bool)
    )


def score_toxicity(
    docs: DataFrame, model: WindowClassifier, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score each ``text`` and return the ``keep`` columns plus ``score``, ``predicted`` and ``worst_window``.

    All overlapping windows are scored regardless of text length, without a shuffle. ``score`` (0 to 1) is the highest
    window score, weighted by the other potentially toxic windows. ``worst_window`` is the index of the first word of
    the highest-scoring window; ties go to the earliest. ``predicted`` is 1 when the score is at least 0.5.

    Null or blank texts are scored as one empty window. Each input row produces one output row, and empty input gives
    empty output. Other columns are ignored; an output column replaces a ``keep`` column of the same name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> list:
        scores, window_starts = broadcast_model.value.score(texts)
        return [scores, (scores >= TOXICITY_THRESHOLD).astype(np.int32), window_starts]

    return map_text_column(
        docs, score_batch, "score double, predicted int, worst_window bigint", keep
    )
