"""Aggregations for the emotion, gender and age charts.

``faces`` is the output of ``flatten_faces`` and ``results`` is the model's nested output. Reports first aggregate to
one row per label, or per label and integer age, so percentages, ranks and offsets are computed over only a few rows.
Percentages range from 0 to 100.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from artloom.faces.flatten import MAN, WOMAN
from artloom.functions.numbers import percent
from artloom.functions.text import capitalize
from artloom.operators import distributions
from artloom.operators.ranking import top_rows
from artloom.operators.summaries import with_global_stats

# Emojis for the emotion display labels. Unrecognized emotions fall back to DEFAULT_EMOJI.
EMOTION_EMOJIS = {
    "happy": "😊",
    "sad": "😢",
    "angry": "😠",
    "surprise": "😲",
    "fear": "😨",
    "disgust": "🤢",
    "neutral": "😐",
}
DEFAULT_EMOJI = "😶"

# (label, min age, max age), with inclusive bounds. Age 0 and ages above 100 are not in any band.
AGE_BANDS = (
    ("0-18", 1, 18),
    ("19-30", 19, 30),
    ("31-45", 31, 45),
    ("46-60", 46, 60),
    ("60+", 61, 100),
)

PERCENTILES = (5, 25, 50, 75, 95)

_GENDER_SPLIT_EXPRS = (
    "count(*) AS faces",
    f"count_if(gender = '{MAN}') AS men",
    f"count_if(gender = '{WOMAN}') AS women",
    f"try_divide(100D * count_if(gender = '{MAN}'), count(*)) AS men_pct",
    f"try_divide(100D * count_if(gender = '{WOMAN}'), count(*)) AS women_pct",
    "avg(age) AS mean_age",
)


def summarize_batch(results: DataFrame, faces: DataFrame) -> DataFrame:
    """Summarize an analysis run in one row: crop count (including failures), face count, gender split and age range."""
    crop_counts = results.selectExpr(
        "count(*) AS crops", "count_if(size(faces.age) > 0) AS crops_with_faces"
    )
    return with_global_stats(
        crop_counts,
        faces.selectExpr(
            *_GENDER_SPLIT_EXPRS, "min(age) AS min_age", "max(age) AS max_age"
        ),
    )


def headline_figures(faces: DataFrame) -> DataFrame:
    """Return one row of dashboard metrics: gender split, mean age, mean confidence and the most frequent emotion."""
    return faces.selectExpr(
        *_GENDER_SPLIT_EXPRS,
        "avg(emotion_confidence) AS mean_confidence",
        "mode(emotion, true) AS top_emotion",
    )


def count_faces(faces: DataFrame) -> DataFrame:
    """Count faces by emotion, gender and age as ``weight``. Reports on these columns accept the result as ``faces``."""
    return faces.groupBy("emotion", "gender", "age").agg(F.count("*").alias("weight"))


def gender_distribution(faces: DataFrame) -> DataFrame:
    return _add_percentages(_count_by_labels(faces, "gender"))


def emotion_distribution(faces: DataFrame) -> DataFrame:
    """Count faces by dominant emotion, with percentage, rank, a four-letter ``short_label`` and an emoji ``label``."""
    when_clauses = " ".join(
        f"WHEN '{emotion}' THEN '{emoji}'" for emotion, emoji in EMOTION_EMOJIS.items()
    )
    return _add_percentages(_count_by_labels(faces, "emotion")).withColumns(
        {
            "rank": F.row_number().over(Window.orderBy(F.desc("faces"), "emotion")),
            "short_label": F.substring("emotion", 1, 4),
            "label": F.concat_ws(
                " ",
                F.expr(f"CASE emotion {when_clauses} ELSE '{DEFAULT_EMOJI}' END"),
                capitalize("emotion"),
            ),
        }
    )


def top_emotions(faces: DataFrame, count: int = 3) -> DataFrame:
    """Return the ``count`` most frequent emotions, with percentages of their combined total."""
    top_counts = top_rows(
        _count_by_labels(faces, "emotion"), [F.desc("faces"), "emotion"], count
    )
    return _add_percentages(top_counts.select("rank", "emotion", "faces"))


def emotion_gender_counts(faces: DataFrame) -> DataFrame:
    """Count faces for all pairs of observed emotions and genders, including zeros, with each bar's ``stack_offset``."""
    genders = F.collect_set("gender").over(Window.partitionBy())
    counts = _count_by_labels(faces, "emotion", "gender").withColumn("genders", genders)
    exploded = counts.selectExpr(
        "emotion", "gender AS counted", "faces AS n", "explode(genders) AS gender"
    )
    return exploded.groupBy("emotion", "gender").agg(
        F.expr("sum(if(counted = gender, n, 0)) AS faces"),
        F.expr("sum(if(counted < gender, n, 0)) AS stack_offset"),
    )


def mean_age_matrix(faces: DataFrame) -> DataFrame:
    """Rank emotions by descending mean age, with separate means for men and women (null if there are none)."""
    filters = {
        "mean_age": "true",
        "man_mean_age": f"gender = '{MAN}'",
        "woman_mean_age": f"gender = '{WOMAN}'",
    }
    mean_template = "sum(double(age) * weight) FILTER (WHERE {1}) / sum(weight) FILTER (WHERE {1}) AS {0}"
    means = (
        distributions.with_default_weight(faces)
        .dropna(subset=["emotion", "age"])
        .groupBy("emotion")
    )
    means = means.agg(
        *(
            F.expr(mean_template.format(*alias_and_filter))
            for alias_and_filter in filters.items()
        )
    )
    rank = F.row_number().over(Window.orderBy(F.desc("mean_age"), "emotion"))
    return means.select(
        "emotion", "mean_age", rank.alias("rank"), "man_mean_age", "woman_mean_age"
    )


def faces_per_crop(results: DataFrame) -> DataFrame:
    """Count crops by number of faces, from 1 to the observed maximum, filling gaps with 0."""
    size_counts = (
        results.selectExpr("size(faces.age) AS size")
        .filter("size > 0")
        .groupBy("size")
        .count()
    )
    exploded = size_counts.selectExpr("*", "explode(sequence(1, size)) AS n_faces")
    return exploded.groupBy("n_faces").agg(
        F.expr("sum(if(n_faces = size, count, 0)) AS crops")
    )


def age_histogram(faces: DataFrame, bins: int = 20) -> DataFrame:
    """Compute an equal-width age histogram, with the mean and exact median on every row."""
    age_counts = distributions.value_counts(faces, "age")
    binned = distributions.histogram(
        age_counts,
        bins,
        mean_age=distributions.mean(),
        median_age=distributions.median(),
    )
    return binned.withColumnRenamed("n", "faces")


def age_histogram_by_gender(faces: DataFrame, bins: int = 15) -> DataFrame:
    """Compute an equal-width age histogram for each gender, over that gender's age range."""
    age_counts = distributions.value_counts(faces, "age", ["gender"])
    return distributions.histogram(age_counts, bins, ["gender"]).withColumnRenamed(
        "n", "faces"
    )


def confidence_histogram(faces: DataFrame, bins: int = 15) -> DataFrame:
    """Compute an equal-width histogram of confidence in the dominant emotion, with the mean on every row."""
    confidences = distributions.observation_values(faces, "emotion_confidence")
    binned = distributions.histogram(
        confidences, bins, mean_confidence=distributions.mean()
    )
    return binned.withColumnRenamed("n", "faces")


def age_box_stats(faces: DataFrame) -> DataFrame:
    """Compute exact box plot statistics of age for men and women."""
    return distributions.box_plot_stats(
        _count_ages_by_gender(faces), ["gender"]
    ).selectExpr(
        *(
            "gender",
            "n AS faces",
            "mean AS mean_age",
            "q1",
            "median AS median_age",
            "q3",
        ),
        *("whisker_low", "whisker_high", "outliers", "notch_low", "notch_high"),
    )


def age_density(faces: DataFrame, points: int = 100) -> DataFrame:
    """Compute kernel density estimates of age for men and women, for use in a violin plot."""
    return distributions.kernel_density(
        _count_ages_by_gender(faces), points, ["gender"]
    ).selectExpr(
        "gender",
        "point",
        "position AS age",
        "density",
        "mean AS mean_age",
        "median AS median_age",
    )


def age_bands(faces: DataFrame) -> DataFrame:
    """Count faces in each of the ``AGE_BANDS``, including empty bands."""
    return (
        distributions.with_default_weight(faces)
        .agg(_age_band_counts())
        .select(F.inline("bands"))
    )


def compute_emotion_by_age_band(faces: DataFrame) -> DataFrame:
    """Compute face counts and percentages within each age band for every emotion seen in any band, including zeros."""
    emotions = (
        distributions.with_default_weight(faces)
        .filter("emotion IS NOT NULL")
        .groupBy("emotion")
        .agg(_age_band_counts())
    )
    band_counts = emotions.filter("array_max(bands.faces) > 0").select(
        "emotion", F.inline("bands")
    )
    return _add_percentages(band_counts.select("band", "emotion", "faces"), "band")


def get_age_confidence_points(faces: DataFrame) -> DataFrame:
    """Return each face's age and confidence for a scatter plot grouped by emotion, dropping rows with nulls."""
    return faces.select(
        "crop_id", "face_id", "emotion", "age", "emotion_confidence"
    ).dropna()


def estimate_confidence_quantiles(
    faces: DataFrame, percentiles: tuple[int, ...] = PERCENTILES, accuracy: int = 2_000
) -> DataFrame:
    """Estimate confidence percentiles per emotion as observed values, with relative rank error at most 1/``accuracy``.

    Uses a mergeable sketch because confidence is continuous, so exact quantiles would keep every value in memory.
    """
    estimates = F.percentile_approx(
        "emotion_confidence", [percentile / 100 for percentile in percentiles], accuracy
    )
    emotions = faces.filter("emotion_confidence IS NOT NULL").groupBy("emotion")
    emotions = emotions.agg(F.count("*").alias("faces"), estimates.alias("estimates"))
    return emotions.select(
        "emotion", "faces", F.posexplode("estimates").alias("at", "confidence")
    ).select(
        "emotion",
        F.get(F.lit(list(percentiles)), "at").alias("percentile"),
        "faces",
        "confidence",
    )


def _count_by_labels(faces: DataFrame, *label_cols: str) -> DataFrame:
    labelled = distributions.with_default_weight(faces).dropna(subset=list(label_cols))
    return labelled.groupBy(*label_cols).agg(F.sum("weight").alias("faces"))


def _add_percentages(counts: DataFrame, *partition_cols: str) -> DataFrame:
    return counts.withColumn(
        "pct",
        percent("faces", F.sum("faces").over(Window.partitionBy(*partition_cols))),
    )


def _count_ages_by_gender(faces: DataFrame) -> DataFrame:
    return distributions.value_counts(
        faces.filter(f"gender IN ('{MAN}', '{WOMAN}')"), "age", ["gender"]
    )


def _age_band_counts() -> Column:
    band_exprs = (
        f"({index} AS band_idx, '{label}' AS band, "
        f"coalesce(sum(weight) FILTER (WHERE age BETWEEN {min_age} AND {max_age}), 0) AS faces)"
        for index, (label, min_age, max_age) in enumerate(AGE_BANDS)
    )
    return F.expr(f"array({', '.join(band_exprs)}) AS bands")
