"""Multi-turn question answering: each chat is processed sequentially so every answer is in the next question's history.

Each chat is routed to the collection shard nearest to its next question. That shard's task keeps answering the chat's
questions as long as it can prove that no other shard has a nearer passage. Chats that need a cross-shard search are
then joined against the whole collection together, and routed again with the retrieved context.

A long chat can need one step per question, so steps must be cheap. Once the pending questions fit into one tile, they
are broadcast to the passages instead: such a step scans the collection in place and shuffles only the hits.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from artloom.operators.cell_join import TILE_BYTES, Tile
from artloom.operators.cells import max_batch_rows
from artloom.operators.neighbours import VectorIndex
from artloom.operators.ranking import top_rows_per_group
from artloom.operators.tasks import (
    MODEL_BATCH_ROWS,
    arrow_schema,
    try_call_batch,
    slice_batches,
    map_batches,
    flat_map_row_batches,
    per_worker,
    task_count,
)
from artloom.operators.vector_scan import scan_neighbours
from artloom.retrieval.answering import Assistant
from artloom.retrieval.collection import Retriever
from artloom.retrieval.history import HistoryBuffer, format_exchange
from artloom.retrieval.search import PASSAGE_SEPARATOR, context
from artloom.sources.scratch import new_scratch_path
from artloom.sources.tables import materialize

# Maximum number of questions per chat in one pass. The rest are deferred to the next pass.
QUESTIONS_PER_TRIP = 512
# Bytes reserved in a tile for each passage's text.
PASSAGE_BYTES = 2048
# Up to this many questions, scan tasks emit passage texts with their hits. Above it, texts are joined to the top k only.
FEW_QUESTIONS = 1024

_SEARCH = "rewritten_query string, embedding array<float>"
_CHAT = f"""
    query_id bigint, may_have_more boolean, exchanges array<string>,
    pending array<struct<arrival: bigint, turn: bigint, question: string>>, {_SEARCH},
    replies array<struct<arrival: bigint, turn: bigint, question: string, history_length: bigint,
        rewritten_query: string, reply: string, error: string>>"""
_IS_WAITING = "size(pending) > 0"


def answer_sequentially(
    questions: DataFrame,
    earlier: DataFrame,
    passages: VectorIndex,
    assistant: Assistant,
    history_turns: int | None = None,
    tile_bytes: int = TILE_BYTES,
    questions_per_trip: int = QUESTIONS_PER_TRIP,
) -> DataFrame:
    """Add ``history_length``, ``rewritten_query``, ``reply`` and ``error`` to already deduplicated ``questions``.

    ``questions`` has ``conv_id``, ``received_at``, ``turn`` and ``question`` columns and is processed in arrival order.
    ``earlier`` holds these chats' previous questions, with their ``reply`` and ``batch`` number. Each history contains
    the last ``history_turns`` exchanges, or all of them if None. The members of ``passages`` must include ``text``.
    """
    spark = questions.sparkSession
    folder = new_scratch_path(questions.sparkSession, "dialogue")
    step_counter = count()
    runner = _AssistantRunner(assistant, history_turns)
    schema = StructType.fromDDL(_CHAT)
    cell_join = passages.join(assistant.passages, tile_bytes, PASSAGE_BYTES)
    retriever = Retriever.of(passages, assistant.passages, tile_bytes)
    answered = earlier
    scanner = _PassageScanner(passages, assistant.passages, tile_bytes)

    def checkpoint_step(chats: DataFrame) -> DataFrame:
        path = f"{folder}/step={next(step_counter)}"
        chats.write.parquet(path)
        return spark.read.schema(schema).parquet(path)

    unanswered, may_have_more = questions, True
    while may_have_more:
        chats = _group_by_chat(unanswered, answered, history_turns, questions_per_trip)
        chats = flat_map_row_batches(
            chats,
            runner.first_searches,
            ["exchanges", "pending"],
            _SEARCH,
            chats.columns,
        )
        may_have_more = False
        while True:
            chats = checkpoint_step(
                cell_join.at_home(chats, runner.talk, schema, ["text"])
            )
            num_waiting, limit_reached = chats.selectExpr(
                f"count_if({_IS_WAITING})", "bool_or(may_have_more)"
            ).first()
            may_have_more = may_have_more or limit_reached
            if num_waiting <= scanner.most_questions:
                break
            chats = chats.filter(_IS_WAITING).drop("replies")
            chats = (
                retriever.with_passages(chats, chats)
                .withColumn("context", context())
                .drop("hits")
            )
        while num_waiting and len(
            queries := chats.filter(_IS_WAITING)
            .selectExpr("query_id", "embedding")
            .toArrow()
        ):
            chats = checkpoint_step(
                map_batches(
                    scanner.with_contexts(chats, queries), runner.answer_one, schema
                )
            )
        replies = (
            spark.read.schema(_CHAT)
            .parquet(folder)
            .selectExpr("query_id AS conv_id", "inline(replies)")
        )
        replies = replies.withColumn("received_at", F.timestamp_micros("arrival")).drop(
            "arrival"
        )
        unanswered = questions.join(replies, ["conv_id", "turn"], "left_anti")
        answered = earlier.unionByName(replies, allowMissingColumns=True)
    return replies


def _group_by_chat(
    questions: DataFrame, answered: DataFrame, history_turns: int | None, most: int
) -> DataFrame:
    """Return one row per waiting chat, with its retained ``exchanges`` and up to ``most`` earliest pending questions."""
    sort_key = F.expr("(batch IS NULL AS is_latest, batch, received_at, turn) AS when")
    answered = answered.select(
        "conv_id", sort_key, format_exchange("question", "reply").alias("said")
    )
    if history_turns is not None:
        answered = top_rows_per_group(
            answered, ["conv_id"], [F.desc("when")], history_turns
        )
    pending = questions.selectExpr(
        "conv_id", "(unix_micros(received_at) AS arrival, turn, question) AS due"
    )
    combined = top_rows_per_group(pending, ["conv_id"], ["due"], most).unionByName(
        answered, allowMissingColumns=True
    )
    chats = combined.repartition(task_count(combined), "conv_id").groupBy(
        F.col("conv_id").alias("query_id")
    )
    chats = chats.agg(
        F.expr(
            "sort_array(collect_list((when, said)) FILTER (WHERE due IS NULL)).said AS exchanges"
        ),
        F.expr("sort_array(collect_list(due)) AS pending"),
    )
    return chats.filter(_IS_WAITING).withColumn(
        "may_have_more", F.size("pending") == most
    )


class _PassageScanner:
    """Retrieves contexts for up to ``most_questions`` chats in a single scan, without shuffling the passages."""

    def __init__(self, passages: VectorIndex, top_k: int, tile_bytes: int):
        self.most_questions = tile_bytes // (
            4 * passages.cells.centres.shape[1] + 32 * (top_k + 1)
        )
        self._keys = list(passages.keys)
        self._count = top_k
        self._passages = passages.members.select(*self._keys, "embedding", "text")
        self._tasks = task_count(self._passages)
        top_hits_expr = f"slice(sort_array(collect_list(hit)), 1, {top_k})"
        self._context = F.array_join(
            F.expr(f"{top_hits_expr}.text"), PASSAGE_SEPARATOR
        ).alias("context")

    def with_contexts(self, chats: DataFrame, queries: pa.Table) -> DataFrame:
        """Return the waiting ``chats``, each with the ``context`` retrieved for its ``embedding`` in ``queries``."""
        if len(queries) <= FEW_QUESTIONS:
            hits = scan_neighbours(queries, self._passages, self._keys, self._count)
        else:
            hits = scan_neighbours(queries, self._vectors, self._keys, self._count)
            hits = top_rows_per_group(
                hits, ["query_id"], ["distance", *self._keys], self._count
            )
            hits = self._passages.join(hits.hint("broadcast"), self._keys)
        hits = hits.selectExpr(
            "query_id",
            f"(distance, {', '.join(self._keys)}, text) AS hit",
            "NULL AS chat",
        )
        chats = chats.filter(_IS_WAITING).selectExpr(
            "query_id", "NULL", "struct(* EXCEPT (query_id, replies))"
        )
        num_partitions = min(self._tasks, math.ceil(len(queries) / MODEL_BATCH_ROWS))
        grouped = (
            hits.union(chats)
            .repartition(num_partitions, "query_id")
            .groupBy("query_id")
        )
        grouped = grouped.agg(F.expr("any_value(chat, true) AS chat"), self._context)
        return grouped.selectExpr("query_id", "chat.*", "context")

    @cached_property
    def _vectors(self) -> DataFrame:
        return materialize(self._passages.drop("text"), "vectors")


@dataclass
class _ChatState:
    """Task-local chat state. The query, embedding and ``context`` (once retrieved) are for the first pending question."""

    query_id: int
    may_have_more: bool
    exchanges: HistoryBuffer
    pending: list[dict]
    rewritten_query: str | None
    embedding: Sequence[float]
    context: str | None = None
    replies: list[tuple] = field(default_factory=list)


class _AssistantRunner:
    """Runs the assistant's models on batches of chats inside a task."""

    def __init__(self, assistant: Assistant, history_turns: int | None):
        loaders = (
            assistant.load_encoder,
            assistant.load_rewriter,
            assistant.load_answerer,
        )
        self._encoder, self._rewriter, self._answerer = map(per_worker, loaders)
        self._history_turns = history_turns
        self._types = arrow_schema(_CHAT)

    def first_searches(self, chats: Sequence[tuple]) -> Iterator[list[tuple]]:
        requests = [
            (HistoryBuffer(exchanges).history, pending[0]["question"])
            for exchanges, pending in chats
        ]
        return ([query] for query in self._searches(requests))

    def talk(self, tile: Tile, routed_chats: pa.Table) -> pa.Table:
        """Answer one question per chat per iteration, until every chat is finished or needs a search beyond this tile."""
        chats = self._unpacked(routed_chats.drop_columns(["shard", "part", "tile"]))
        texts, active_chats = tile.block.members["text"].to_numpy(), chats
        while active_chats:
            chats_to_search = [chat for chat in active_chats if chat.context is None]
            for batch in batched(
                chats_to_search, max_batch_rows(tile.shards.cells.centres)
            ):
                hits, unsearched = tile.search(
                    np.array([chat.embedding for chat in batch], np.float32)
                )
                for chat_idx in np.flatnonzero(~unsearched.any(axis=1)):
                    rows = hits.rows[chat_idx, np.isfinite(hits.distances[chat_idx])]
                    batch[chat_idx].context = PASSAGE_SEPARATOR.join(texts[rows])
            ready_chats = [chat for chat in active_chats if chat.context is not None]
            for batch in batched(ready_chats, MODEL_BATCH_ROWS):
                self._advance(batch)
            active_chats = [chat for chat in ready_chats if chat.pending]
        return self._repacked(chats)

    def answer_one(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Answer the next pending question of each chat, using its already retrieved ``context``."""
        for chats in map(self._unpacked, slice_batches(batches, MODEL_BATCH_ROWS)):
            self._advance(chats)
            yield from self._repacked(chats).to_batches()

    def _unpacked(self, rows: pa.Table | pa.RecordBatch) -> list[_ChatState]:
        return [
            _ChatState(
                **row
                | {"exchanges": HistoryBuffer(row["exchanges"], self._history_turns)}
            )
            for row in rows.to_pylist()
        ]

    def _repacked(self, chats: Sequence[_ChatState]) -> pa.Table:
        rows = [
            vars(chat) | {"exchanges": list(chat.exchanges) if chat.pending else None}
            for chat in chats
        ]
        return pa.Table.from_pylist(rows, self._types)

    def _advance(self, chats: Sequence[_ChatState]) -> None:
        """Answer each chat's first pending question from its context, then rewrite and embed the next one."""
        answers = try_call_batch(
            self._answerer(),
            [(chat.context, chat.pending[0]["question"]) for chat in chats],
        )
        for chat, (reply, error) in zip(chats, answers):
            question_row, chat.context = chat.pending.pop(0), None
            chat.replies.append(
                (
                    *question_row.values(),
                    len(chat.exchanges.history),
                    chat.rewritten_query,
                    reply,
                    error,
                )
            )
            chat.exchanges.add(question_row["question"], reply)
        waiting_chats = [chat for chat in chats if chat.pending]
        queries = self._searches(
            [
                (chat.exchanges.history, chat.pending[0]["question"])
                for chat in waiting_chats
            ]
        )
        for chat, query in zip(waiting_chats, queries):
            chat.rewritten_query, chat.embedding = query

    def _searches(self, requests: Sequence[tuple[str, str]]) -> Iterator[tuple]:
        """Return a rewritten query and embedding per (history, question) pair. If rewriting fails, embed the question."""
        rewritten = [query for query, _ in try_call_batch(self._rewriter(), requests)]
        texts = [
            question if query is None else query
            for (_, question), query in zip(requests, rewritten)
        ]
        return zip(
            rewritten,
            np.asarray(self._encoder()(texts) if texts else [], np.float32),
            strict=True,
        )
