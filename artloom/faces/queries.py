"""Face analysis queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from artloom import standins
from artloom.faces import context, flatten, reports
from artloom.paintings.features import painting_features
from artloom.sources.scratch import new_scratch_path
from artloom.sources.tables import read_table, write_table


def flatten_faces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the face results to one row per face."""
    return _read_faces(spark, sf_dir, *flatten.FACE_COLUMNS)


def face_batch_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize crop and face counts, the gender split and the age range."""
    return reports.summarize_batch(
        read_table(spark, sf_dir, "face_results"),
        _read_faces(spark, sf_dir, "gender", "age"),
    )


def emotion_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count faces by dominant emotion, with percentages, ranks and display labels."""
    return reports.emotion_distribution(_read_faces(spark, sf_dir, "emotion"))


def gender_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count faces by estimated gender, with percentages."""
    return reports.gender_distribution(_read_faces(spark, sf_dir, "gender"))


def top_emotions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three most common emotions, with percentages of their combined total."""
    return reports.top_emotions(_read_faces(spark, sf_dir, "emotion"))


def emotion_gender_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count faces by emotion and gender, with offsets for a stacked bar chart."""
    return reports.emotion_gender_counts(
        _read_faces(spark, sf_dir, "emotion", "gender")
    )


def confidence_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a 15-bin histogram of the model's confidence in the dominant emotion."""
    return reports.confidence_histogram(
        _read_faces(spark, sf_dir, "emotion_confidence")
    )


def faces_per_crop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count person crops by number of detected faces, excluding crops with none."""
    return reports.faces_per_crop(read_table(spark, sf_dir, "face_results"))


def age_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a 20-bin histogram of estimated age, with the mean and median."""
    return reports.age_histogram(_read_faces(spark, sf_dir, "age"))


def age_histogram_by_gender(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a 15-bin age histogram for each gender, over that gender's age range."""
    return reports.age_histogram_by_gender(_read_faces(spark, sf_dir, "gender", "age"))


def age_box_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute box plot statistics of age for men and women."""
    return reports.age_box_stats(_read_faces(spark, sf_dir, "gender", "age"))


def age_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute kernel density estimates of age for men and women."""
    return reports.age_density(_read_faces(spark, sf_dir, "gender", "age"))


def age_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count faces in each of the five age bands."""
    return reports.age_bands(_read_faces(spark, sf_dir, "age"))


def mean_age_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute mean age per emotion, overall and by gender, ranked by the overall mean."""
    return reports.mean_age_matrix(
        _read_faces(spark, sf_dir, "emotion", "gender", "age")
    )


def age_confidence_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each face's age and confidence for a scatter plot grouped by emotion."""
    return reports.get_age_confidence_points(
        _read_faces(spark, sf_dir, "emotion", "age", "emotion_confidence")
    )


def approx_confidence_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quantiles of the model's confidence for each emotion."""
    return reports.estimate_confidence_quantiles(
        _read_faces(spark, sf_dir, "emotion", "emotion_confidence")
    )


def emotion_by_age_band(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the emotion distribution within each age band."""
    return reports.compute_emotion_by_age_band(
        _read_faces(spark, sf_dir, "emotion", "age")
    )


def faces_by_author(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the gender, age and most frequent emotion of the faces in each author's paintings."""
    faces = _read_faces(spark, sf_dir, "emotion", "gender", "age")
    return context.summarize_faces_by_author(
        faces, read_table(spark, sf_dir, "paintings")
    )


def emotion_by_object(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the percentage of happy faces in paintings with and without each object class."""
    detections = read_table(spark, sf_dir, "detections")
    classes = read_table(spark, sf_dir, "detector_classes")
    return context.compute_emotion_by_object(
        _read_faces(spark, sf_dir, "emotion"), detections, classes
    )


def scene_settings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize person counts and the percentage of happy faces by scene setting, such as indoor or outdoor."""
    paintings = read_table(spark, sf_dir, "paintings").select("image_id")
    features = painting_features(paintings, read_table(spark, sf_dir, "detections"))
    return context.summarize_scene_settings(
        features, _read_faces(spark, sf_dir, "emotion")
    )


def _read_faces(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    return flatten.flatten_faces(read_table(spark, sf_dir, "face_results"), columns)
