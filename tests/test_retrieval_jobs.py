"""Tests for indexing and question answering. All articles and questions are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from artloom import standins
from artloom.plans.knowledge_base import (
    Indexer,
    build_collection,
    extend_collection,
    search_collection,
)
from artloom.plans.queries import STUB_ASSISTANT, STUB_INDEXER
from artloom.retrieval.answering import Assistant, answer_questions
from artloom.retrieval.collection import Retriever
from artloom.retrieval.embedding import embed_texts
from artloom.retrieval.history import TURNS_PER_BLOCK, build_chat_history
from artloom.sources.tables import read_table
from tests import brute_force
from tests.compare import assert_rows, collect_sorted_rows
from tests.inspection import FileCounter, stages_of

ARTICLES_SCHEMA = "doc_id bigint, text string"


def test_each_text_is_embedded_once_across_loads(table, tmp_path):
    embedding_counter = FileCounter(tmp_path / "embedded")

    def encode(texts):
        embedding_counter.add(len(texts))
        return np.ones((len(texts), 2))

    indexer = Indexer(lambda: encode)
    incremental_df = table(ARTICLES_SCHEMA, [(1, "old"), (2, "new"), (3, " new\n")])
    build_collection(
        table(ARTICLES_SCHEMA, [(7, "old"), (8, "old")]), str(tmp_path), indexer
    )
    extend_collection(incremental_df, str(tmp_path), indexer)
    collection_df = extend_collection(incremental_df, str(tmp_path), indexer)
    assert_rows(
        collection_df.select("chunk_id", "load_no", "text"),
        [("7:0", 1, "old"), ("2:0", 2, "new")],
    )
    assert embedding_counter.value == 2
    assert_rows(
        build_collection(incremental_df, str(tmp_path), indexer).select(
            "chunk_id", "load_no"
        ),
        [("1:0", 1), ("2:0", 1)],
    )


def test_raw_documents_are_converted_and_failures_recorded(spark, table, tmp_path):
    raw_df = table(
        "doc_id bigint, text binary", [(1, b"same"), (2, b"\xff"), (3, b"same")]
    )
    indexer = Indexer(standins.letter_encoder, lambda: bytes.decode, drop_repeats=False)
    assert_rows(
        build_collection(raw_df, str(tmp_path), indexer).select("doc_id", "text"),
        [(1, "same"), (3, "same")],
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "last_conversion"))
        .filter("status = 'failed'")
        .select("doc_id"),
        [(2,)],
    )


def test_embedding_fails_when_encoder_returns_too_few_vectors(table):
    with pytest.raises(Exception, match="returned 0 vectors"):
        embed_texts(
            table(ARTICLES_SCHEMA, [(1, "a")]), lambda: lambda texts: np.zeros((0, 2))
        ).collect()


def test_chat_history_is_complete_across_multiple_blocks(table):
    turns = [(1, turn, "user", f"q{turn}") for turn in range(3 * TURNS_PER_BLOCK + 1)]
    lines = [f"\nRole: user\n Content: {text}" for *_, text in turns]
    expected = [(1, turn, text, "\n".join(lines[:turn])) for _, turn, _, text in turns]
    assert_rows(build_chat_history(table("conversations", turns)), expected)


@pytest.mark.parametrize("turns_per_block", [1, 3, 1000])
def test_chat_history_is_independent_of_block_size(table, turns_per_block):
    turns = [
        (1, n**7, role, f"{role} {n}")
        for n in range(-60, 60)
        for role in ("user", "bot")[: 1 + n % 2]
    ]
    turns += [(1, 0, "user", ""), (2, 5, "user", "alone")]

    def build_expected_history(conv_id: int, turn: int) -> str:
        previous_turns = (
            row[2:] for row in sorted(turns) if row[0] == conv_id and row[1] < turn
        )
        return "\n".join(
            f"\nRole: {role}\n Content: {text}" for role, text in previous_turns
        )

    input_df = table(
        "conversations",
        [*turns, *turns[:9], (1, None, "user", "lost"), (1, 3, "user", None)],
    )
    expected = [
        (conv_id, turn, text, build_expected_history(conv_id, turn))
        for conv_id, turn, role, text in turns
        if role == "user"
    ]
    assert_rows(build_chat_history(input_df, turns_per_block=turns_per_block), expected)


def test_long_chat_with_sparse_turns_is_balanced_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("artloom.retrieval.history.task_count", lambda df: 16)
    chat_df = spark.range(4000).selectExpr(
        "1L AS conv_id", "id * 1000 AS turn", "'user' AS role", "'made up' AS text"
    )
    with stages_of(spark) as stages:
        lengths_df = build_chat_history(chat_df).select(
            F.spark_partition_id().alias("task"), F.length("history").alias("length")
        )
        task_lengths = [
            length for _, length in lengths_df.groupBy("task").sum("length").collect()
        ]
    assert (
        sum(task_lengths)
        == len("\n\nRole: user\n Content: made up") * 4000 * 3999 // 2 - 3999
    )
    assert max(task_lengths) < 0.2 * sum(task_lengths)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 5 * 4000


def test_single_model_assistant_rewrites_answers_and_handles_failures(table):
    def complete(prompt: str) -> str:
        if prompt in ("R[|bbb]", "A[aaa|{aaa}]"):
            raise RuntimeError("unavailable")
        return prompt

    assistant = Assistant.from_language_model(
        standins.letter_encoder,
        lambda: complete,
        "R[{history}|{question}]",
        "A[{context}|{question}]",
    )
    passages_df = table(
        "doc_id bigint, chunk_idx int, text string, embedding array<float>",
        [(1, 0, "aaa", brute_force.embedding("aaa"))],
    )
    questions_df = table(
        "question string, history string", [("q", "h"), ("bbb", ""), ("{aaa}", "")]
    )
    assert_rows(
        answer_questions(questions_df, Retriever(passages_df, 3), assistant),
        [
            ("q", "R[h|q]", ["aaa"], "A[aaa|q]", None),
            ("bbb", None, ["aaa"], "A[aaa|bbb]", None),
            ("{aaa}", "R[|{aaa}]", ["aaa"], None, "unavailable"),
        ],
    )


def test_answers_are_independent_of_tile_size(spark, folders, tmp_path):
    passages_df = build_collection(
        read_table(spark, folders["odd"], "articles"), str(tmp_path), STUB_INDEXER
    )
    questions_df = build_chat_history(
        read_table(spark, folders["odd"], "conversations")
    )
    tiled_df = answer_questions(
        questions_df, Retriever(passages_df, 3, tile_bytes=1_000), STUB_ASSISTANT
    )
    assert_rows(
        tiled_df,
        collect_sorted_rows(
            answer_questions(questions_df, Retriever(passages_df, 3), STUB_ASSISTANT)
        ),
    )


def test_incremental_load_appends_to_index_and_rebuild_drops_it(table, tmp_path):
    def snapshot_index_files() -> set:
        return {
            (path, path.stat().st_mtime_ns)
            for path in (tmp_path / "chunks" / "_index").rglob("*.parquet")
        }

    initial_df = table(ARTICLES_SCHEMA, list(enumerate("abcdefgh")))
    question_df = table("id int, text string", [(1, "zz")])
    build_collection(
        initial_df, str(tmp_path), Indexer(standins.letter_encoder, search_index=True)
    )
    files_before = snapshot_index_files()
    extend_collection(table(ARTICLES_SCHEMA, [(20, "z")]), str(tmp_path), STUB_INDEXER)
    files_after = snapshot_index_files()
    assert_rows(
        search_collection(question_df, str(tmp_path), standins.letter_encoder, 1),
        [(1, 1, "20:0", "z", 0.0)],
    )
    assert files_before < files_after == snapshot_index_files()

    build_collection(initial_df, str(tmp_path), STUB_INDEXER)
    with pytest.raises(ValueError, match="without a search index"):
        search_collection(question_df, str(tmp_path), standins.letter_encoder)
