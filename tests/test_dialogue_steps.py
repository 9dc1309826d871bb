"""Tests for multi-turn chats over a sharded collection."""

import numpy as np
import pytest

from artloom.operators.cell_join import CellJoin
from artloom.operators.neighbours import VectorIndex
from artloom.plans.knowledge_base import build_collection
from artloom.plans.queries import STUB_ASSISTANT, STUB_INDEXER
from artloom.retrieval import dialogue
from artloom.retrieval.collection import PASSAGE_KEY
from artloom.streaming.bot import read_outbox
from tests import brute_force
from tests.compare import assert_rows
from tests.odd_tables import make_timestamp


@pytest.mark.parametrize(
    ("few_questions", "scanned_chats", "joins"), [(8, 8, 1), (0, 8, 1), (8, 1, 2)]
)
def test_pending_chats_are_answered_without_rejoining_collection(
    spark, table, tmp_path, monkeypatch, few_questions, scanned_chats, joins
):
    def record_join(self, queries, function, schema, payload=()):
        join_payloads.extend(payload)
        return original_join(self, queries, function, schema, payload)

    # Synthetic articles and chat turns. Each text ties with its reverse in every search.
    rng = np.random.default_rng(3)
    texts = ["".join(rng.choice(list("abcdefgh"), 12)) for _ in range(23)]
    articles = list(enumerate(texts[:20] + [text[::-1] for text in texts[:20]]))
    chat_turns = [(1, 0), (1, 1), (1, 2), (2, 0)]
    messages = [
        (
            chat_id,
            turn,
            make_timestamp(turn),
            make_timestamp(turn),
            texts[20 + turn] * chat_id,
        )
        for chat_id, turn in chat_turns
    ]
    passages = build_collection(
        table("documents", articles), str(tmp_path), STUB_INDEXER
    )
    join_payloads = []
    original_join = CellJoin.at_home
    monkeypatch.setattr(CellJoin, "at_home", record_join)
    monkeypatch.setattr(dialogue, "FEW_QUESTIONS", few_questions)
    replies = dialogue.answer_sequentially(
        table("chat_messages", messages).withColumnRenamed("text", "question"),
        read_outbox(spark, str(tmp_path)),
        VectorIndex.build(passages, PASSAGE_KEY, lloyd_steps=0),
        STUB_ASSISTANT,
        tile_bytes=240 * scanned_chats,
    )
    expected = brute_force.Library(
        [{"doc_id": doc_id, "text": text} for doc_id, text in articles]
    ).replies(messages)
    assert_rows(
        replies.select("conv_id", "turn", "history_length", "rewritten_query", "reply"),
        expected,
    )
    assert len(join_payloads) == joins
