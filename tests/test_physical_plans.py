"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from artloom.catalog import queries as catalog
from artloom.faces import queries as faces
from artloom.paintings import queries as paintings
from artloom.retrieval import queries as retrieval
from artloom.video import queries as video
from tests.compare import get_data_folder
from tests.inspection import get_plan

RELATIONAL_QUERIES = [
    catalog.download_plan,
    catalog.selection_funnel,
    catalog.images_per_artist,
    catalog.catalog_audit,
    paintings.sample_paintings,
    paintings.class_count_matrix,
    paintings.object_cooccurrence,
    paintings.style_profile,
    paintings.overlapping_person_groups,
    faces.age_histogram,
    faces.age_density,
    faces.emotion_gender_counts,
    faces.emotion_by_object,
    faces.scene_settings,
    retrieval.dedup_chunks,
    retrieval.chat_history,
    video.style_jobs,
    video.plan_frames,
]


def get_query_plan(spark, query) -> str:
    return get_plan(query(spark, get_data_folder("sf0.001")), "formatted")


@pytest.mark.parametrize("query", RELATIONAL_QUERIES, ids=lambda query: query.__name__)
def test_reports_avoid_python_udfs_cross_joins_and_binary_columns(spark, query):
    plan = get_query_plan(spark, query)
    assert not re.search("Cartesian|NestedLoop|Python|InArrow|InPandas", plan)
    assert not re.search("ReadSchema: .*binary", plan)


def test_selection_filters_are_pushed_down(spark):
    pushed_filters = " ".join(
        re.findall("PushedFilters: .*", get_query_plan(spark, catalog.download_plan))
    )
    for predicate in (
        "IsNotNull(iiifurl)",
        "EqualTo(classification,Painting)",
        "EqualTo(roletype,artist)",
    ):
        assert predicate in pushed_filters


@pytest.mark.parametrize(
    "query",
    [
        catalog.download_plan,
        catalog.images_by_classification,
        catalog.images_by_artists,
    ],
)
def test_object_id_not_null_filter_is_pushed_down(spark, query):
    assert re.search(
        r"PushedFilters: .*IsNotNull\(depictstmsobjectid\)",
        get_query_plan(spark, query),
    )


def test_age_reports_prune_score_maps_from_read_schema(spark):
    (read_schema,) = set(
        re.findall("ReadSchema: (.*)", get_query_plan(spark, faces.age_box_stats))
    )
    assert (
        read_schema == "struct<faces:array<struct<dominant_gender:string,age:double>>>"
    )
