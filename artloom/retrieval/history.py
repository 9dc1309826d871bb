"""Build the chat history preceding each question and format it for a prompt."""

from collections import deque

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from artloom.operators.ranking import with_row_number
from artloom.operators.skew import prepare_build_side, skew_join
from artloom.operators.tasks import task_count
from artloom.sources.scratch import checkpoint

HUMAN, ASSISTANT = "human", "assistant"

# Format string for a history entry (role, text), and the separator between entries.
ENTRY_FORMAT = "\nRole: %s\n Content: %s"
ENTRY_SEPARATOR = "\n"

TURNS_PER_BLOCK = 64
BLOCKS_PER_SUPERBLOCK = 16


def build_chat_history(
    conversations: DataFrame,
    question_role: str = "user",
    turns_per_block: int = TURNS_PER_BLOCK,
) -> DataFrame:
    """Return ``conv_id``, ``turn``, ``question`` and the ``history`` of all earlier turns for each ``question_role`` row.

    Incomplete and duplicate rows are dropped. A conversation of up to ``turns_per_block`` rows forms a single block.
    Longer ones are split into blocks of that many turns, regardless of turn numbering, and formatted by separate tasks:
    a history is the text of all preceding blocks plus the earlier turns of its own. A turn never spans blocks.
    """
    messages = conversations.dropna(subset=["conv_id", "turn", "role", "text"])
    long_chats = checkpoint(
        messages.groupBy("conv_id").count().filter(F.col("count") > turns_per_block)
    )
    if long_chats.isEmpty():
        blocks = _group_into_blocks(
            messages.withColumn("block", F.lit(0)), question_role
        ).withColumn("opening", F.array())
    else:
        turns = skew_join(
            messages.select("conv_id", "turn"), long_chats, "conv_id", "left_semi"
        ).distinct()
        ranked = with_row_number(
            turns, [F.desc("turn")], "from_end", within=["conv_id"]
        )
        ranked = prepare_build_side(
            ranked.selectExpr(
                "conv_id", "turn", f"(from_end - 1) DIV {turns_per_block} AS block"
            )
        )
        with_block_ids = messages.join(ranked, ["conv_id", "turn"], "left").fillna(
            0, "block"
        )
        blocks = _with_history_prefix(
            checkpoint(_group_into_blocks(with_block_ids, question_role))
        )
    questions = blocks.select("*", F.inline("questions"))
    lines = F.expr(
        "concat(opening, slice(lines, 1, int(array_position(turns, turn)) - 1))"
    )
    history = F.array_join(lines, ENTRY_SEPARATOR)
    return questions.select(
        "conv_id", "turn", F.col("text").alias("question"), history.alias("history")
    )


def format_exchange(question: str, answer: str) -> Column:
    """Format a question and its answer as history entries, omitting the answer if it is null."""
    return F.concat_ws(
        ENTRY_SEPARATOR,
        _format_entry(F.lit(HUMAN), question),
        _format_entry(F.lit(ASSISTANT), answer),
    )


class HistoryBuffer(deque):
    """Task-local buffer of a chat's last ``maxlen`` exchanges, oldest first, formatted as by ``format_exchange``."""

    @property
    def history(self) -> str:
        return ENTRY_SEPARATOR.join(self)

    def add(self, question: str, answer: str | None = None) -> None:
        entries = ((HUMAN, question), (ASSISTANT, answer))
        self.append(
            ENTRY_SEPARATOR.join(
                ENTRY_FORMAT % entry for entry in entries if entry[1] is not None
            )
        )


def _group_into_blocks(messages: DataFrame, question_role: str) -> DataFrame:
    grouped = messages.groupBy("conv_id", "block").agg(
        F.expr("sort_array(collect_set((turn, role, text))) AS entries")
    )
    return grouped.select(
        "conv_id",
        "block",
        F.col("entries.turn").alias("turns"),
        F.transform(
            "entries", lambda entry: _format_entry(entry.role, entry.text)
        ).alias("lines"),
        F.filter("entries", lambda entry: entry.role == question_role).alias(
            "questions"
        ),
    )


def _with_history_prefix(blocks: DataFrame) -> DataFrame:
    """Add an ``opening`` column with the texts that precede each block, using a two-level prefix scan.

    A block's text is replicated to later blocks in its superblock, and a superblock's text to all blocks of later
    superblocks. Block IDs count down to 0 at a conversation's end, so target blocks can be computed without a lookup.
    """
    superblock_size = BLOCKS_PER_SUPERBLOCK
    texts = blocks.filter("block > 0").select(
        "conv_id", "block", F.array_join("lines", ENTRY_SEPARATOR).alias("text")
    )
    texts = texts.selectExpr(
        "conv_id",
        "-block AS sender",
        "text",
        f"block DIV {superblock_size} * {superblock_size} AS last",
    )
    block_prefixes = texts.filter("-sender > last").withColumn(
        "block", F.expr("explode(sequence(last, -sender - 1))")
    )

    sorted_texts = F.expr("sort_array(collect_list((sender, text))).text")
    superblocks = (
        texts.filter("last > 0")
        .repartition(task_count(texts), "conv_id", "last")
        .groupBy("conv_id", "last")
    )
    superblocks = superblocks.agg(
        F.min("sender").alias("sender"),
        F.array_join(sorted_texts, ENTRY_SEPARATOR).alias("text"),
    )
    superblock_prefixes = superblocks.withColumn(
        "block", F.expr("explode(sequence(0L, last - 1))")
    )

    prefix_parts = block_prefixes.unionByName(superblock_prefixes).repartition(
        task_count(texts), "conv_id", "block"
    )
    prefixes = prefix_parts.groupBy("conv_id", "block").agg(
        sorted_texts.alias("opening")
    )
    repartitioned = blocks.repartition(task_count(blocks), "conv_id", "block")
    joined = repartitioned.join(prefixes.hint("merge"), ["conv_id", "block"], "left")
    return joined.withColumn("opening", F.coalesce("opening", F.array()))


def _format_entry(role: Column, text: Column | str) -> Column:
    role_prefix, text_prefix, _ = ENTRY_FORMAT.split("%s")
    return F.concat(F.lit(role_prefix), role, F.lit(text_prefix), text)
