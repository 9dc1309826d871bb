"""Tests for the matrix of detection counts per painting and class."""

from artloom.paintings.features import class_count_matrix
from artloom.sources.tables import materialize
from artloom.standins import NUMBERED_CLASSES
from tests.compare import assert_rows
from tests.inspection import get_final_plan


def test_class_counts_are_not_broadcast(spark):
    paintings = materialize(spark.range(3).selectExpr("id AS image_id"), "paintings")
    boxes = materialize(
        spark.range(2).selectExpr(
            "1L AS image_id", "id AS box_idx", "'kind 7' AS class_name"
        ),
        "boxes",
    )
    matrix = class_count_matrix(paintings, boxes, NUMBERED_CLASSES)
    assert "Broadcast" not in get_final_plan(matrix)
    assert_rows(
        matrix.select("image_id", "kind_7", "person"), [(0, 0, 0), (1, 2, 0), (2, 0, 0)]
    )
