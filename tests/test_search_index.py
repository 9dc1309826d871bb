"""Tests for the persisted search index: incremental loads, search and lookup. All texts are synthetic."""

import shutil
from pathlib import Path

import numpy as np
import pytest

from artloom import standins
from artloom.operators.cell_join import CellJoin
from artloom.plans.knowledge_base import (
    Indexer,
    build_collection,
    extend_collection,
    look_up,
    search_collection,
)
from artloom.plans.queries import STUB_ASSISTANT
from artloom.retrieval.answering import answer_questions
from artloom.retrieval.collection import Retriever
from artloom.retrieval.search_index import SearchIndex
from tests import brute_force
from tests.compare import assert_rows, collect_sorted_rows
from tests.inspection import get_final_plan

ARTICLES_SCHEMA = "doc_id bigint, text string"
INDEXER = Indexer(standins.letter_encoder, search_index=True)
RNG = np.random.default_rng(4)
TOPICS = RNG.dirichlet(np.full(26, 0.5), size=12)


def make_topic_texts(count: int, length: int) -> list[str]:
    return [
        bytes(
            (97 + RNG.choice(26, length, p=TOPICS[n % len(TOPICS)])).tolist()
        ).decode()
        for n in range(count)
    ]


TEXTS = list(enumerate(make_topic_texts(1500, 300) + make_topic_texts(100, 12)))
QUESTIONS = make_topic_texts(120, 40)
LIBRARY = brute_force.Library(
    [{"doc_id": doc_id, "text": text} for doc_id, text in TEXTS]
)


def exact_distances(question: str) -> np.ndarray:
    return np.sort(
        np.square(LIBRARY.vectors - brute_force.embedding(question)).sum(axis=1)
    )


def snapshot_files(directory: Path | str) -> set[tuple]:
    return {
        (path, path.stat().st_mtime_ns) for path in Path(directory).rglob("*.parquet")
    }


@pytest.fixture(scope="module")
def collection(table, tmp_path_factory) -> str:
    """Build a collection in three loads (one article, the bulk, the rest), checking that each is append-only."""
    collection_dir = str(tmp_path_factory.mktemp("collection"))
    for batch in (TEXTS[:1], TEXTS[1:1400] + TEXTS[1500:], TEXTS[1300:]):
        files_before = snapshot_files(collection_dir)
        extend_collection(table(ARTICLES_SCHEMA, batch), collection_dir, INDEXER)
        assert files_before < snapshot_files(collection_dir)
    return collection_dir


def test_cell_count_grows_after_small_initial_load(spark, collection):
    index = SearchIndex.open(spark, collection)
    assert index.cells.sizes.sum() == index.vectors.members.count() == len(TEXTS)
    assert (
        len(index.cells.runs) == 3
        and 36 <= len(index.cells) <= 44
        and index.cells.sizes.max() < len(TEXTS) / 5
    )


def test_search_meets_recall_target_with_stored_probes(
    spark, table, collection, monkeypatch
):
    monkeypatch.delattr(CellJoin, "exact")
    questions_df = table("id int, text string", list(enumerate(QUESTIONS)))
    results_df = search_collection(questions_df, collection, INDEXER.load_encoder)
    hits = collect_sorted_rows(results_df, "id", "distance")
    assert len(hits) == 5 * len(QUESTIONS)
    assert (
        np.mean(
            [
                distance <= exact_distances(QUESTIONS[question_id])[4]
                for question_id, distance in hits
            ]
        )
        >= 0.9
    )
    assert sum(SearchIndex.open(spark, collection).probes(0.95)) <= 10
    assert "dynamicpruning" in get_final_plan(results_df)


def test_answers_from_stored_segments_match_brute_force(spark, table, collection):
    retriever = Retriever.of(
        SearchIndex.open(spark, collection).vectors, 3, tile_bytes=20_000
    )
    questions_df = table(
        "question string, history string", [(question, "") for question in QUESTIONS]
    )
    expected = [
        (question, *LIBRARY.answer("", question), None) for question in QUESTIONS
    ]
    assert_rows(answer_questions(questions_df, retriever, STUB_ASSISTANT), expected)


@pytest.mark.parametrize("slack", [1, 1.25])
def test_lookup_respects_distance_bound_and_scans_few_rows(spark, collection, slack):
    index = SearchIndex.open(spark, collection)
    files_before = snapshot_files(collection)
    scanned_row_counts = []
    for question in [*QUESTIONS[:3], "", "zzz"]:
        hits, scanned_cells = index.look_up(
            np.array(brute_force.embedding(question)), 5, slack
        )
        assert (
            hits["distance"].to_numpy() <= slack * exact_distances(question)[:5]
        ).all()
        scanned_row_counts.append(index.members_of(scanned_cells).count())
    assert (
        np.median(scanned_row_counts) < len(TEXTS) / 4
        and snapshot_files(collection) == files_before
    )


def test_next_load_reindexes_segment_with_missing_cells(spark, table, tmp_path):
    build_collection(table(ARTICLES_SCHEMA, [(1, "aaa")]), str(tmp_path), INDEXER)
    extend_collection(table(ARTICLES_SCHEMA, [(2, "zzz")]), str(tmp_path), INDEXER)
    shutil.rmtree(tmp_path / "chunks" / "_index" / "cells" / "segment=2")
    assert_rows(
        look_up(spark, str(tmp_path), INDEXER.load_encoder, "z"),
        [(1, "1:0", "aaa", 2e6)],
    )
    extend_collection(table(ARTICLES_SCHEMA, []), str(tmp_path), INDEXER)
    results_df = look_up(spark, str(tmp_path), INDEXER.load_encoder, "z")
    assert_rows(results_df, [(1, "2:0", "zzz", 0), (2, "1:0", "aaa", 2e6)])
