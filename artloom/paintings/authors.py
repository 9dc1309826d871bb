"""Distribution of the archive's paintings by author. Authors are the exact, non-null values of ``eng_author``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from artloom.functions.text import short_name
from artloom.operators.ranking import with_row_number, sample_exact, top_rows

LEADING_AUTHORS = 5
SAMPLE_SIZE = 250
SAMPLE_SEED = 42


def paintings_with_author(paintings: DataFrame) -> DataFrame:
    """Return ``image_id``, ``filename`` and ``author`` for paintings with a non-null author."""
    return paintings.filter("eng_author IS NOT NULL").selectExpr(
        "image_id", "filename", "eng_author AS author"
    )


def author_counts(paintings: DataFrame) -> DataFrame:
    """Return each author's ``paintings`` count, ``rank`` by that count, and a ``short_name`` for charts."""
    ranked = with_row_number(
        _count_by_author(paintings), [F.desc("paintings"), "author"], "rank"
    )
    return ranked.withColumn("short_name", short_name("author"))


def top_authors(paintings: DataFrame, n: int = LEADING_AUTHORS) -> DataFrame:
    """Return the top ``n`` authors by ``paintings`` with their ``author_rank``, breaking ties by ascending name."""
    return top_rows(
        _count_by_author(paintings), [F.desc("paintings"), "author"], n, "author_rank"
    )


def filter_to_top_authors(paintings: DataFrame, n: int = LEADING_AUTHORS) -> DataFrame:
    """Filter ``paintings_with_author`` to the top ``n`` authors and add their ``author_rank``."""
    return paintings_with_author(paintings).join(
        F.broadcast(top_authors(paintings, n).drop("paintings")), "author"
    )


def sample_paintings(
    paintings: DataFrame, size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return a reproducible sample with each author's count of sampled paintings. Image content is not read."""
    sample = sample_exact(
        paintings.select("image_id", "filename", "eng_author"), "image_id", size, seed
    )
    count_per_author = F.nullif(
        F.count("eng_author").over(Window.partitionBy("eng_author")), F.lit(0)
    )
    return sample.select(
        "image_id",
        "sample_rank",
        "filename",
        "eng_author",
        count_per_author.alias("author_paintings"),
    )


def restrict_to_sample(
    paintings: DataFrame, size: int | None, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return the full rows of the paintings chosen by ``sample_paintings``, or all paintings if ``size`` is None."""
    if size is None:
        return paintings
    sampled_ids = sample_exact(paintings.select("image_id"), "image_id", size, seed)
    return paintings.join(F.broadcast(sampled_ids), "image_id", "left_semi")


def _count_by_author(paintings: DataFrame) -> DataFrame:
    return (
        paintings_with_author(paintings)
        .groupBy("author")
        .agg(F.count("*").alias("paintings"))
    )
