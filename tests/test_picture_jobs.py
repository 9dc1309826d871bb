"""Tests for the image and report jobs, and for bounding box geometry on images with many detections."""

import random

import pyarrow.parquet as pq
import pytest
from artloom.faces import sql as face_sql
from artloom.paintings import geometry, sql
from artloom.paintings.archive import read_archive
from artloom.paintings.attribution import AuthorModel, with_class_counts
from artloom.paintings.clustering import cluster_compositions
from artloom.paintings.composition import compare_traits
from artloom.paintings.detection import get_image_status, run_detector
from artloom.paintings.features import class_count_matrix
from artloom.plans.attribution import train_and_evaluate_attribution
from artloom.plans.reports import write_composition_report, write_face_report
from artloom.sources.csv_files import write_csv
from artloom.sources.tables import read_table
from tests import odd_tables
from tests.compare import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.odd_tables import make_timestamp, ppm


def box(
    image_id: int,
    box_idx: int,
    class_name: str,
    corners: tuple = (0, 0, 1, 1),
    confidence: float = 0.5,
) -> tuple:
    return (
        image_id,
        box_idx,
        0,
        class_name,
        confidence,
        *map(float, corners),
        make_timestamp(0),
    )


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory) -> str:
    """Write skewed input tables where two images have most of the boxes, with varied sizes and some exact overlaps."""
    rng, boxes = random.Random(3), []
    for box_idx in range(900):
        x = rng.uniform(-20, 40)
        y = rng.uniform(-20, 40)
        size = rng.choice([0, 0.3, 4, 11, 16, 24, 60])
        width = size * rng.uniform(0.7, 1.4)
        height = size * rng.uniform(0.7, 1.4)
        corners = (0, 0, 8, 8) if box_idx % 9 == 0 else (x, y, x + width, y + height)
        image_id = rng.choice([0] * 12 + [1] * 6 + [2])
        class_name = rng.choice(["person"] * 6 + ["dog", "dog", "cat"])
        boxes.append(
            box(image_id, box_idx, class_name, corners, rng.choice([0.5, 0.7, 0.9]))
        )
    boxes += [(3, *rest) for _, *rest in boxes[:40]]
    folder = tmp_path_factory.mktemp("crowded")
    odd_tables.write(folder)
    pq.write_table(
        odd_tables.to_arrow("detections", boxes + boxes[:50]),
        folder / "detections.parquet",
    )
    return str(folder)


def test_overlap_groups_across_tiles(spark, crowded):
    groups_df = geometry.group_overlapping_boxes(
        read_table(spark, crowded, "detections"), tile_boxes=25
    )
    assert_matches_sql(groups_df, crowded, sql.OVERLAPPING_PERSON_GROUPS)


def test_people_with_objects_across_tiles(spark, crowded):
    tables = read_table(spark, crowded, "detections"), read_table(
        spark, crowded, "detector_classes"
    )
    assert_matches_sql(
        geometry.people_with_objects(*tables, tile_boxes=25),
        crowded,
        sql.PEOPLE_WITH_OBJECTS,
    )


def test_read_archive_combines_descriptions_and_image_files(spark, tmp_path):
    (tmp_path / "pictures" / "roe").mkdir(parents=True)
    (tmp_path / "pictures" / "roe" / "a.jpg").write_bytes(ppm(2, 2))
    filenames = ["roe/a.jpg", "roe/missing.jpg", "../d.csv"]
    header = "filename,ru_title,ru_author,gpt_description,eng_title,eng_author\n"
    (tmp_path / "d.csv").write_text(
        header + "".join(f"{name},,,,,NA\n" for name in filenames)
    )
    archive_df = read_archive(
        spark, str(tmp_path / "d.csv"), str(tmp_path / "pictures")
    )
    expected = zip(range(3), filenames, [None] * 3, [ppm(2, 2), None, None])
    assert_rows(
        archive_df.select("image_id", "filename", "eng_author", "content"), expected
    )


def test_image_status_distinguishes_failure_from_no_detections(table):
    def load_detector():
        def detect(image):
            if len(image) > 1:
                yield "cat", 0.5, 0, 0, 1, 1
            if len(image) > 2:
                raise MemoryError("too large")

        return detect

    paintings_df = table(
        "image_id bigint, filename string, content binary",
        [(n, "p", ppm(n, n)) for n in range(4)],
    )
    status_df = get_image_status(run_detector(paintings_df, load_detector)).drop(
        "error"
    )
    assert_rows(
        status_df, [(0, "failed", 0), (1, "ok", 0), (2, "ok", 1), (3, "failed", 0)]
    )


def test_composition_report_tables_match_reference_sql(spark, folders, tmp_path):
    folder = folders["odd"]
    descriptions_df = read_table(spark, folder, "paintings").drop("content")
    tables = read_table(spark, folder, "detections"), read_table(
        spark, folder, "detector_classes"
    )
    outputs = write_composition_report(
        spark, write_csv(descriptions_df, str(tmp_path), "in"), *tables, str(tmp_path)
    )
    assert_rows(
        outputs["paintings"].select(descriptions_df.columns),
        collect_sorted_rows(descriptions_df),
    )
    assert_matches_sql(outputs["people"], folder, sql.PEOPLE_BY_AUTHOR)
    assert_matches_sql(outputs["top_objects"], folder, sql.TOP_OBJECTS_PER_AUTHOR)
    assert_matches_sql(
        outputs["subjects"].drop("portraits", "landscapes"), folder, sql.CATEGORY_HITS
    )
    assert_matches_sql(outputs["complexity"], folder, sql.COMPLEXITY_BY_AUTHOR)
    assert_matches_sql(outputs["animals"], folder, sql.ANIMAL_MATRIX)
    assert outputs["traits"].count() == 30


def test_face_report_tables_match_reference_sql(spark, folders, tmp_path):
    outputs = write_face_report(
        read_table(spark, folders["odd"], "face_results"), str(tmp_path)
    )
    reference_sql = {
        "faces": face_sql.FLATTEN_FACES,
        "emotions": face_sql.EMOTION_DISTRIBUTION,
        "genders": face_sql.GENDER_DISTRIBUTION,
        "age_histogram": face_sql.AGE_HISTOGRAM,
        "age_histogram_by_gender": face_sql.AGE_HISTOGRAM_BY_GENDER,
        "age_box_figures": face_sql.AGE_BOX_STATS,
        "age_density": face_sql.AGE_DENSITY,
        "age_bands": face_sql.AGE_BANDS,
        "emotions_by_gender": face_sql.EMOTION_GENDER_COUNTS,
        "mean_ages": face_sql.MEAN_AGE_MATRIX,
        "top_emotions": face_sql.TOP_EMOTIONS,
        "confidence_histogram": face_sql.CONFIDENCE_HISTOGRAM,
        "faces_per_crop": face_sql.FACES_PER_CROP,
    }
    for name, query in reference_sql.items():
        assert_matches_sql(outputs[name], folders["odd"], query)


def test_constant_trait_is_not_rescaled(table):
    profile_df = table(
        "author string, paintings int, a_pct double, b double",
        [("x", 3, 10, 7), ("y", 2, 20, 7), ("z", 2, 30, 7)],
    )
    scaled = {"a": (0, 50, 100), "b": (7, 7, 7)}
    expected = [
        (trait, rank, value, 13.5)
        for trait in scaled
        for rank, value in enumerate(scaled[trait], start=1)
    ]
    assert_rows(
        compare_traits(profile_df).select(
            "trait", "author_rank", "scaled", "grand_mean"
        ),
        expected,
    )


def test_class_count_matrix_resolves_column_name_collisions(spark, table):
    detections_df = table(
        "detections", [box(0, 0, "tea cup"), box(0, 1, "Tea_cup"), box(0, 2, "Tea_cup")]
    )
    matrix_df = class_count_matrix(
        spark.range(1).toDF("image_id"),
        detections_df,
        ["tea cup", "Tea_cup", "image id"],
    )
    assert matrix_df.columns[:4] == ["image_id", "tea_cup", "Tea_cup_2", "image_id_2"]
    assert_rows(matrix_df, [(0, 1, 2, 0, False, 3)])


def test_fewer_distinct_compositions_than_clusters(spark, table):
    labels = [["dog"], ["dog", "dog"], ["dog", "cat", "cat"], ["cat"]]
    detections_df = table(
        "detections",
        [
            box(n, *entry)
            for n, names in enumerate(labels)
            for entry in enumerate(names)
        ],
    )
    result = cluster_compositions(spark.range(9).toDF("image_id"), detections_df)
    assert_rows(
        result.members.select("image_id", "distance"), [(n, 0.0) for n in range(4)]
    )
    assert_rows(
        result.clusters.select("paintings", "mean_shares.dog"),
        [(2, 1.0), (1, 1 / 3), (1, None)],
    )


def test_saved_author_model_reproduces_predictions(spark, folders, tmp_path):
    paintings_df, detections_df = (
        read_table(spark, folders["odd"], name) for name in ("paintings", "detections")
    )
    result = train_and_evaluate_attribution(paintings_df, detections_df, str(tmp_path))
    model = AuthorModel.load(spark, str(tmp_path / "model"))
    rescored_df = model.attribute(
        with_class_counts(
            result.predictions.select("image_id", "author"),
            detections_df,
            model.classes,
        )
    )
    predictions = collect_sorted_rows(result.predictions)
    assert_rows(rescored_df.drop("counts"), predictions)
    accuracy = sum(
        author == predicted for _, author, predicted, _ in predictions
    ) / len(predictions)
    assert_rows(
        result.accuracy.filter("author IS NULL"), [(None, len(predictions), accuracy)]
    )


def test_attribution_with_single_author_and_no_detections(table, tmp_path):
    paintings_df = table(
        "image_id bigint, filename string, eng_author string",
        [(n, str(n), "Roe") for n in range(12)],
    )
    result = train_and_evaluate_attribution(
        paintings_df, table("detections", []), str(tmp_path)
    )
    assert_rows(result.predictions, [(6, "Roe", "Roe", 1.0)])


def test_clustering_and_attribution_handle_high_cardinality_class_names(
    table, tmp_path
):
    rows = [(n, str(n), "AB"[n % 2]) for n in range(200)]
    paintings_df = table("image_id bigint, filename string, eng_author string", rows)
    boxes = [box(n % 200, n, f"rare {n}") for n in range(10_001)] + [
        box(n, -1, author) for n, _, author in rows
    ]
    result = cluster_compositions(paintings_df, table("detections", boxes))
    assert (
        result.members.count() == 200
        and result.members.select("cluster").distinct().count() == 8
    )
    accuracy_df = train_and_evaluate_attribution(
        paintings_df, table("detections", boxes), str(tmp_path)
    ).accuracy
    assert accuracy_df.filter("author IS NULL").first().accuracy > 0.9
