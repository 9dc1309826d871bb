"""Convert raw documents to packed training sequences: filter, deduplicate, decontaminate, pack.

Every stage takes a Spark session, the previous stage's output, and the input table directory. Filtering stages return
only the columns of ``documents``. All stages return an empty table for empty input and process texts of any length
without truncation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from artloom.llm.decontamination import find_contamination
from artloom.llm.jaccard_join import drop_near_duplicates
from artloom.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_filters,
)
from artloom.llm.queries import pack_documents, read_corpus_table
from artloom.llm.toxicity import score_toxicity, train_toxicity_model
from artloom.sources.scratch import new_scratch_path
from artloom.sources.tables import ensure_parallelism, write_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Null and duplicate rows are scored too."""
    model = train_toxicity_model(
        *(read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    return (
        score_toxicity(ensure_parallelism(docs, "doc_id"), model, COLUMNS)
        .filter("predicted = 0")
        .select(*COLUMNS)
    )


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages labelled in ``docs``.

    A row's ``lang`` may be null. If it is null in all rows, every text containing a letter is kept. Duplicate rows are
    kept or dropped together, and ties between languages do not affect the result.
    """
    filters = train_language_filters(docs)
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    predictions = identify_languages(docs, filters, COLUMNS)
    return predictions.filter(
        is_known if filters.planes else F.col("text").rlike(r"\p{L}")
    ).select(*COLUMNS)


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Ties are broken by text hash. Identical rows count as duplicates. Rows with no words or a null id are always kept.
    """
    return drop_near_duplicates(docs.select(*COLUMNS), width=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark items.

    Null texts and texts with no words are kept. Duplicate rows are kept or dropped together.
    """
    contamination = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), keep=COLUMNS
    )
    return contamination.filter("NOT contaminated").select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all chunks of all rows into training sequences, including duplicate rows and rows with a null id.

    A null or empty text yields only the end token. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each writes a Parquet table to the shared directory for the next to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs
