"""Streaming chat transcripts, where each answer becomes part of the history for the next question."""

from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from artloom.operators.ranking import top_rows_per_group
from artloom.operators.tasks import Loader, attempt, map_ordered_groups, per_worker
from artloom.retrieval.answering import Responder
from artloom.retrieval.history import ASSISTANT, HUMAN, HistoryBuffer
from artloom.streaming.chats import ChatTable
from artloom.streaming.feeds import Feed
from artloom.streaming.routing import QUESTION, route

_ENTRY_SCHEMA = "position bigint, turn bigint, role string, content string"
_TRANSCRIPTS_TABLE = ChatTable("transcripts", f"conv_id bigint, {_ENTRY_SCHEMA}")


def start_transcripts(
    spark: SparkSession,
    source: Feed,
    output_folder: str,
    load_responder: Loader[Responder],
    history_turns: int | None = None,
) -> StreamingQuery:
    """Start a query that answers each question using its chat history and appends both messages to ``transcripts``.

    Chats run in parallel, but questions within a chat depend on each other, so one task processes them in arrival
    order. Redelivered messages are skipped. If the responder raises, the question is recorded without an answer.
    ``history_turns`` limits the responder's history to that many recent question-answer pairs, which also bounds
    how much history is shuffled. The stored transcript is never truncated.
    """
    get_responder = per_worker(load_responder)

    def process_chat(rows: Iterator[tuple]) -> Iterator[tuple]:
        buffer = HistoryBuffer((), history_turns)
        next_position = 0
        for turn, entries in groupby(rows, lambda row: row[0]):
            _, positions, (question, *answers) = zip(*entries)
            if positions[0] is None:
                answer, _ = attempt(get_responder(), buffer.history, question)
                answers = [] if answer is None else [answer]
                positions = range(next_position, next_position + 1 + len(answers))
                yield from zip(
                    positions, (turn, turn), (HUMAN, ASSISTANT), (question, *answers)
                )
            buffer.add(question, *answers)
            next_position = positions[-1] + 1

    def generate_entries(new_messages: DataFrame, history: DataFrame) -> DataFrame:
        if history_turns is not None:
            history = top_rows_per_group(
                history, ["conv_id"], [F.desc("position")], 2 * history_turns + 1
            )
        df = history.unionByName(new_messages, allowMissingColumns=True)
        order_by = ["received_at", "position", "turn"]
        return map_ordered_groups(
            df,
            ["conv_id"],
            order_by,
            process_chat,
            ["turn", "position", "content"],
            _ENTRY_SCHEMA,
        )

    questions = source.read(spark, "chat_messages").filter(route() == QUESTION)
    questions = questions.selectExpr(
        "conv_id", "received_at", "turn", "text AS content"
    )
    return _TRANSCRIPTS_TABLE.follow(source, questions, output_folder, generate_entries)


def read_transcripts(spark: SparkSession, output_folder: str) -> DataFrame:
    return _TRANSCRIPTS_TABLE.read(spark, output_folder).drop("batch")
