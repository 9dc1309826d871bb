"""Tests for the composition and face reports, using small synthetic inputs and hand-calculated expected values."""

import math

import pytest

from artloom.faces import reports
from artloom.paintings import composition
from tests.compare import assert_rows


@pytest.fixture(scope="module")
def features(table):
    rows = [
        ("Roe", 1, 3, ["dog", "horse", "person"]),
        ("Roe", 3, 4, ["dog", "person"]),
        ("Roe", 2, 8, ["boat", "chair", "person"]),
        ("Roe", 0, 1, ["horse"]),
        ("Poe", 0, 2, ["cat"]),
        ("Poe", 0, 0, []),
    ]
    return table(
        "author string, persons bigint, boxes bigint, classes array<string>", rows
    )


@pytest.fixture(scope="module")
def faces(table):
    rows = [
        ("happy", "Man", 10, 50.0),
        ("happy", "Man", 20, 60.0),
        ("happy", "Woman", 30, 80.0),
        ("sad", "Man", 30, None),
        ("sad", "Man", 40, 90.0),
        ("fear", "Man", 110, None),
        ("bored", None, None, None),
        (None, "Woman", 0, None),
    ]
    return table(
        "emotion string, gender string, age int, emotion_confidence double", rows
    )


def test_people_and_complexity_by_author(features):
    assert_rows(
        composition.people_by_author(features),
        [("Roe", 4, 3, 1, 75.0, 2.0, 3), ("Poe", 2, 0, 2, 0.0, 0.0, 0)],
    )
    assert_rows(
        composition.complexity_by_author(features),
        [("Roe", 5.0, 8, 1, 1, 1), ("Poe", 0.0, 0, 0, 0, 0)],
    )


def test_category_hits_counts_painting_class_pairs(features):
    assert_rows(
        composition.category_hits(features), [("Roe", 4, 1, 1), ("Poe", 1, 0, 0)]
    )


def test_cooccurrence_counts_only_paintings_with_people(table, features):
    classes_df = table(
        "detector_classes",
        [(0, "person"), (1, "cat"), (2, "horse"), (3, "dog"), (4, "boat")],
    )
    result_df = composition.object_cooccurrence(features, classes_df)
    ranked = [
        ("dog", 2, 200 / 3),
        ("horse", 1, 100 / 3),
        ("boat", 1, 100 / 3),
        ("cat", 0, 0.0),
    ]
    assert_rows(result_df.drop("class_id"), [("Roe", *row) for row in ranked])
    assert_rows(
        composition.top_objects_per_author(result_df, 2),
        [("Roe", 1, *ranked[0]), ("Roe", 2, *ranked[1])],
    )
    assert_rows(
        composition.animal_matrix(features, ["horse"]),
        [("horse", "Roe", 1, 100 / 3), ("horse", "Poe", 0, 0)],
    )


def test_style_profile_includes_all_paintings(features):
    expected = [
        ("Roe", 4, 75.0, 25.0, 75.0, 25.0, 25.0, 4.0),
        ("Poe", 2, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0),
    ]
    assert_rows(composition.style_profile(features), expected)


def test_batch_summary_statistics(table, faces):
    face_results_df = table(
        "faces array<struct<age: double>>",
        [(None,), ([],), *[([{}] * n,) for n in (1, 1, 3, 3)]],
    )
    assert_rows(
        reports.summarize_batch(face_results_df, faces),
        [(6, 4, 8, 5, 2, 62.5, 25.0, 240 / 7, 0, 110)],
    )
    assert_rows(
        reports.headline_figures(faces), [(8, 5, 2, 62.5, 25.0, 240 / 7, 70.0, "happy")]
    )
    assert_rows(reports.faces_per_crop(face_results_df), [(1, 2), (2, 0), (3, 2)])


def test_gender_and_emotion_distributions(faces):
    assert_rows(
        reports.gender_distribution(faces), [("Man", 5, 500 / 7), ("Woman", 2, 200 / 7)]
    )
    assert_rows(
        reports.emotion_distribution(faces).drop("faces"),
        [
            ("happy", 300 / 7, 1, "happ", "😊 Happy"),
            ("sad", 200 / 7, 2, "sad", "😢 Sad"),
            ("bored", 100 / 7, 3, "bore", "😶 Bored"),
            ("fear", 100 / 7, 4, "fear", "😨 Fear"),
        ],
    )
    assert_rows(
        reports.top_emotions(faces),
        [(1, "happy", 3, 50.0), (2, "sad", 2, 100 / 3), (3, "bored", 1, 100 / 6)],
    )


def test_empty_crosstab_cell_has_zero_count_and_null_mean(faces):
    counts_df = (
        reports.emotion_gender_counts(faces).filter("gender = 'Woman'").drop("gender")
    )
    assert_rows(counts_df, [("happy", 1, 2), ("sad", 0, 2), ("fear", 0, 1)])
    expected = [
        ("fear", 110.0, 1, 110.0, None),
        ("sad", 35.0, 2, 35.0, None),
        ("happy", 20.0, 3, 15.0, 30.0),
    ]
    assert_rows(reports.mean_age_matrix(faces), expected)


def test_histograms_and_age_bands(faces):
    assert_rows(
        reports.age_histogram(faces, 2),
        [(0, 0, 55, 6, 240 / 7, 30), (1, 55, 110, 1, 240 / 7, 30)],
    )
    by_gender = [
        ("Man", 0, 10, 60, 4),
        ("Man", 1, 60, 110, 1),
        ("Woman", 0, 0, 15, 1),
        ("Woman", 1, 15, 30, 1),
    ]
    assert_rows(reports.age_histogram_by_gender(faces, 2), by_gender)
    assert_rows(
        reports.confidence_histogram(faces, 2), [(0, 50, 70, 2, 70), (1, 70, 90, 2, 70)]
    )
    bands = [("0-18", 1), ("19-30", 3), ("31-45", 1), ("46-60", 0), ("60+", 0)]
    assert_rows(reports.age_bands(faces).drop("band_idx"), bands)


def test_age_box_plot_stats_and_kernel_density(faces):
    notch = 1.57 * 20 / math.sqrt(5)
    expected = [("Man", 5, 42, 20, 30, 40, 10, 40, 1, 30 - notch, 30 + notch)]
    assert_rows(reports.age_box_stats(faces).filter("gender = 'Man'"), expected)
    bandwidth = math.sqrt(450) * 2**-0.2
    density = math.exp(-0.5 * (15 / bandwidth) ** 2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    midpoint_df = reports.age_density(faces, 3).filter("gender = 'Woman' AND point = 1")
    assert_rows(midpoint_df, [("Woman", 1, 15, density, 15, 15)])
