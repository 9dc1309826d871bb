"""Chat bot that answers a message stream from a vector collection and appends the replies to an outbox."""

import time
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from artloom.operators.cell_join import TILE_BYTES
from artloom.operators.neighbours import VectorIndex
from artloom.retrieval.answering import Assistant
from artloom.retrieval.collection import PASSAGE_KEY, read_passages
from artloom.retrieval.dialogue import answer_sequentially
from artloom.retrieval.search_index import SearchIndex, has_index
from artloom.sources.tables import input_fingerprint
from artloom.streaming.chats import ChatTable
from artloom.streaming.feeds import Feed
from artloom.streaming.routing import GREETING_REPLY, QUESTION, route

_OUTBOX = ChatTable(
    "outbox",
    "conv_id bigint, received_at timestamp, turn bigint, question string, history_length bigint, "
    "rewritten_query string, reply string, error string",
)


def start_bot(
    spark: SparkSession,
    messages: Feed,
    collection_folder: str,
    output_folder: str,
    assistant: Assistant,
    greeting: str = GREETING_REPLY,
    history_turns: int | None = None,
    refresh_seconds: float = 3600,
    tile_bytes: int = TILE_BYTES,
) -> StreamingQuery:
    """Start a query that replies to greetings and questions, in arrival order within each chat.

    The outbox also serves as chat history; the rewriter gets the last ``history_turns`` turns, or all if None. Each
    micro-batch searches the latest version of the collection's persisted index. If there is none, the bot indexes a
    snapshot that is isolated from concurrent uploads. If the collection has changed after ``refresh_seconds``, new
    passages are added to that snapshot and superseded ones are excluded from search results.
    """
    cached_index = _CachedIndex(spark, collection_folder, refresh_seconds)
    if not has_index(spark, collection_folder):
        cached_index.current()

    def generate_replies(new_messages: DataFrame, history: DataFrame) -> DataFrame:
        is_indexed = has_index(spark, collection_folder)
        is_question = F.isnotnull("question")
        index = (
            SearchIndex.open(spark, collection_folder).vectors
            if is_indexed
            else cached_index.current()
        )
        questions_and_history = new_messages.filter(is_question), history.filter(
            is_question
        )
        answers = answer_sequentially(
            *questions_and_history, index, assistant, history_turns, tile_bytes
        )
        greetings = new_messages.filter(~is_question).withColumn(
            "reply", F.lit(greeting)
        )
        return answers.unionByName(greetings, allowMissingColumns=True)

    texts = messages.read(spark, "chat_messages").filter("text IS NOT NULL")
    question = F.when(route() == QUESTION, F.col("text")).alias("question")
    return _OUTBOX.follow(
        messages,
        texts.select("conv_id", "received_at", "turn", question),
        output_folder,
        generate_replies,
    )


def read_outbox(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read each message's ``reply`` and ``conv_id``. Greetings have a null ``question``; failures set ``error``."""
    return _OUTBOX.read(spark, output_folder)


class _CachedIndex:
    """Cell-partitioned vector index of a collection's passages, cached in the shared scratch folder."""

    def __init__(self, spark: SparkSession, folder: str, refresh_seconds: float):
        self._spark = spark
        self._folder = folder
        self._refresh_seconds = refresh_seconds
        self._index = None
        self._version = None
        self._fresh_until = time.monotonic()

    def current(self) -> VectorIndex:
        if time.monotonic() >= self._fresh_until:
            try:
                self._refresh()
            except (Py4JJavaError, PySparkException) as error:
                # Files were replaced during the read. Use the stale index and retry in the next micro-batch.
                if self._index is None or "FILE_NOT_EXIST" not in str(error):
                    raise
        return self._index

    def _refresh(self) -> None:
        passages = read_passages(self._spark, self._folder)
        if (version := input_fingerprint(passages)) != self._version:
            build_or_update = (
                self._index.updated
                if self._index
                else partial(VectorIndex.build, keys=PASSAGE_KEY)
            )
            self._index, self._version = (
                build_or_update(passages, lloyd_steps=0),
                version,
            )
        self._fresh_until = time.monotonic() + self._refresh_seconds
