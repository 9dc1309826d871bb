"""Classify chat messages as greetings, questions or messages to ignore."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from artloom.sources.tables import read_or_empty
from artloom.streaming.feeds import Feed

GREETING = "greeting"
QUESTION = "question"
IGNORED = "ignored"
GREETING_REPLY = "Hello"

# Matches the start command on its own, with arguments, or addressed to a bot as /start@name.
START_COMMAND_PATTERN = r"\A/start(?:\z|[\p{IsWhite_Space}@])"

_ROUTED_SCHEMA = (
    "conv_id bigint, turn bigint, route string, reply string, question string"
)


def route() -> Column:
    """Classify a message: null text (e.g. a sticker) is ignored, /start is a greeting, other text is a question."""
    text = F.col("text")
    return (
        F.when(text.isNull(), IGNORED)
        .when(text.rlike(START_COMMAND_PATTERN), GREETING)
        .otherwise(QUESTION)
    )


def route_messages(messages: DataFrame, greeting: str = GREETING_REPLY) -> DataFrame:
    """Deduplicate batch or streaming messages and return each with its ``route`` and ``reply`` or ``question``."""
    routed = (
        messages.select("conv_id", "turn", "text")
        .dropDuplicates(["conv_id", "turn"])
        .withColumn("route", route())
    )
    return routed.select(
        *("conv_id", "turn", "route"),
        F.when(F.col("route") == GREETING, greeting).alias("reply"),
        F.expr(f"if(route = '{QUESTION}', text, NULL) AS question"),
    )


def start_routing(
    spark: SparkSession,
    source: Feed,
    output_folder: str,
    greeting: str = GREETING_REPLY,
) -> StreamingQuery:
    """Start appending each message to the ``routed`` table exactly once, even with late or duplicate deliveries."""
    return source.append_to(
        route_messages(source.read(spark, "chat_messages"), greeting),
        output_folder,
        "routed",
    )


def read_routed(spark: SparkSession, output_folder: str) -> DataFrame:
    return read_or_empty(spark, f"{output_folder}/routed", _ROUTED_SCHEMA)
