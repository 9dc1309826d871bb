"""Streams give the batch result across micro-batches, restarts, redeliveries and crashes. All chats are made up."""

import os
import re
import shutil
from dataclasses import dataclass
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from artloom import standins
from artloom.catalog.reconciliation import images_per_artist
from artloom.catalog.tables import read_catalog
from artloom.operators.neighbours import TILE_BYTES, VectorIndex
from artloom.plans.knowledge_base import Indexer, build_collection, extend_collection
from artloom.plans.queries import STUB_ASSISTANT, STUB_INDEXER
from artloom.retrieval.answering import Assistant
from artloom.retrieval.collection import PASSAGE_KEY, read_passages
from artloom.retrieval.dialogue import answer_sequentially
from artloom.sources.scratch import get_scratch_root
from artloom.sources.tables import read_table
from artloom.streaming import bot, routing, totals, transcripts, uploads
from artloom.streaming.feeds import Feed
from tests import brute_force
from tests.compare import assert_rows, collect_sorted_rows, read_table_rows
from tests.odd_tables import make_timestamp, to_arrow


def make_message(
    conv_id: int, turn: int, text: str | None, sent: float, received: float
) -> tuple:
    return conv_id, turn, make_timestamp(sent), make_timestamp(received), text


FIRST_BATCH = [
    make_message(1, 0, "/start", 0.1, 0.1),
    make_message(1, 2, "second", 0.3, 0.3),
    make_message(2, 0, "hi", 0.9, 0.9),
]
SECOND_BATCH = [
    make_message(1, 3, "third", 1.1, 1.1),
    make_message(1, 1, "first, but late", 0.2, 1.2),
    make_message(2, 1, None, 1.3, 1.3),
]
MESSAGE_BATCHES = [FIRST_BATCH + FIRST_BATCH[1:], SECOND_BATCH + FIRST_BATCH]


@dataclass(frozen=True)
class CrashingStreamSource(Feed):
    """Stops a job after it has handled a micro-batch but before Spark has recorded that."""

    def for_each_batch(self, stream, output_folder, handle):
        def handle_and_crash(batch, batch_id):
            handle(batch, batch_id)
            raise RuntimeError("simulated crash")

        return super().for_each_batch(stream, output_folder, handle_and_crash)


def run_with_restarts(
    folder: Path, table: str, deliveries: list[list[tuple]], start, crash: bool = True
) -> str:
    """Start the job anew for each delivery, crashing once on the last, and return the output folder."""
    inbox = folder / "inbox"
    output = str(folder / "output")
    inbox.mkdir()
    for number, rows in enumerate(deliveries):
        pq.write_table(to_arrow(table, rows), inbox / f"{number}.parquet")
        if crash and rows is deliveries[-1]:
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                start(CrashingStreamSource(str(inbox)), output).awaitTermination()
        start(Feed(str(inbox)), output).awaitTermination()
    return output


def test_each_message_is_routed_once(spark, tmp_path):
    output = run_with_restarts(
        tmp_path,
        "chat_messages",
        MESSAGE_BATCHES,
        lambda *job: routing.start_routing(spark, *job),
        crash=False,
    )
    questions = [
        (1, 1, "first, but late"),
        (1, 2, "second"),
        (1, 3, "third"),
        (2, 0, "hi"),
    ]
    expected = [
        (conv_id, turn, "question", None, text) for conv_id, turn, text in questions
    ]
    assert_rows(
        routing.read_routed(spark, output),
        [*expected, (1, 0, "greeting", "Hello", None), (2, 1, "ignored", None, None)],
    )


def test_transcripts_survive_a_restart_and_a_failing_responder(spark, tmp_path):
    def respond(history: str, question: str) -> str:
        if question == "third":
            raise RuntimeError("unavailable")
        return f"<{history}>"

    def start(feed, output):
        return transcripts.start_transcripts(spark, feed, output, lambda: respond)

    history = "\nRole: human\n Content: second\n\nRole: assistant\n Content: <>\n\nRole: human\n Content: third"
    assert_rows(
        transcripts.read_transcripts(
            spark, run_with_restarts(tmp_path, "chat_messages", MESSAGE_BATCHES, start)
        ),
        [
            (1, 0, 2, "human", "second"),
            (1, 1, 2, "assistant", "<>"),
            (1, 2, 3, "human", "third"),
            (1, 3, 1, "human", "first, but late"),
            (1, 4, 1, "assistant", f"<{history}>"),
            (2, 0, 0, "human", "hi"),
            (2, 1, 0, "assistant", "<>"),
        ],
    )


def test_a_late_message_corrects_its_day(spark, tmp_path):
    output = run_with_restarts(
        tmp_path,
        "chat_messages",
        MESSAGE_BATCHES,
        lambda *job: totals.start_daily_totals(spark, *job),
    )
    assert_rows(
        totals.DAILY_TOTALS.read(spark, output),
        [
            (make_timestamp(0).date(), 4, 2, 3, 1),
            (make_timestamp(1).date(), 2, 2, 1, 0),
        ],
    )


def test_a_box_counts_once_and_a_painting_once_per_class(spark, table, tmp_path):
    def boxes(*entries: tuple) -> list[tuple]:
        return [
            (image_id, box_idx, 0, name, 0.5, 0.0, 0.0, 1.0, 1.0, make_timestamp(0))
            for image_id, box_idx, name in entries
        ]

    paintings = table(
        "image_id bigint, filename string, eng_author string",
        [(1, "a", "Roe"), (2, "b", "Roe"), (3, "c", None)],
    )
    deliveries = [
        boxes((1, 0, "dog"), (3, 0, "dog"), (9, 0, "dog")),
        boxes((1, 0, "dog"), (1, 1, "dog"), (1, 2, "cat"), (2, 0, "dog")),
    ]
    output = run_with_restarts(
        tmp_path,
        "detections",
        deliveries,
        lambda feed, out: totals.start_object_totals(spark, feed, paintings, out),
    )
    assert_rows(
        totals.OBJECT_TOTALS.read(spark, output),
        [("Roe", "dog", 3, 2), ("Roe", "cat", 1, 1)],
    )


def test_artist_totals_equal_the_batch_counts_after_several_batches(
    spark, folders, tmp_path
):
    catalog = read_catalog(spark, folders["odd"])
    files = pq.read_table(Path(folders["odd"], "image_files.parquet"))
    (tmp_path / "inbox").mkdir()
    for number in range(5):
        pq.write_table(
            files.take(list(range(number, len(files), 5))),
            tmp_path / "inbox" / f"{number}.parquet",
        )
    stream = totals.start_artist_totals(
        spark,
        Feed(str(tmp_path / "inbox"), max_batch_bytes=1),
        catalog,
        str(tmp_path / "out"),
    )
    stream.awaitTermination()
    assert len(stream.recentProgress) == 5
    expected = collect_sorted_rows(
        images_per_artist(read_table(spark, folders["odd"], "image_files"), catalog)
    )
    assert_rows(totals.ARTIST_TOTALS.read(spark, str(tmp_path / "out")), expected)


def test_newer_versions_replace_chunks_on_disk_and_older_ones_change_nothing(
    spark, tmp_path
):
    def start(feed, output, buckets=3):
        return uploads.start_collection_updates(
            spark, feed, output, standins.letter_encoder, buckets, 6, 0, 1
        )

    deliveries = [
        [
            (1, "edited", make_timestamp(1), "one two three"),
            (2, "blanked", make_timestamp(1), "gone"),
            (3, "kept", make_timestamp(5), "same"),
        ],
        [
            (4, "edited", make_timestamp(1), "same"),
            (5, "blanked", make_timestamp(3), " "),
            (6, "kept", make_timestamp(4), "stale"),
        ],
        [
            (7, "blanked", make_timestamp(2), "stale"),
            (1, "edited", make_timestamp(1), "one two three"),
            (8, "new", make_timestamp(0), "fresh"),
        ],
    ]
    output = run_with_restarts(tmp_path, "articles", deliveries, start)
    current = [("edited", 0, 4, "same"), ("kept", 0, 3, "same"), ("new", 0, 8, "fresh")]
    assert_rows(
        uploads.read_current_chunks(spark, output),
        [(*row, brute_force.embedding(row[-1])) for row in current],
    )
    assert read_passages(spark, output).count() == 3
    assert set(pq.read_table(os.path.join(output, "chunks"))["text"].to_pylist()) == {
        None,
        "same",
        "fresh",
    }
    with pytest.raises(ValueError, match="other parameters"):
        start(Feed(str(tmp_path / "inbox")), output, buckets=4)


@pytest.fixture(scope="module")
def collection(spark, folders, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("collection"))
    build_collection(
        read_table(spark, folders["odd"], "articles"), folder, STUB_INDEXER
    )
    return folder


@pytest.mark.parametrize("tile_bytes", [TILE_BYTES, 10_000])
def test_the_bot_replies_once_with_each_chats_own_history(
    spark, folders, collection, tmp_path, tile_bytes
):
    def start(feed, output):
        return bot.start_bot(
            spark, feed, collection, output, STUB_ASSISTANT, tile_bytes=tile_bytes
        )

    outbox = bot.read_outbox(
        spark, run_with_restarts(tmp_path, "chat_messages", MESSAGE_BATCHES, start)
    )
    expected = brute_force.Library(read_table_rows(folders["odd"], "articles")).replies(
        FIRST_BATCH + SECOND_BATCH
    )
    assert_rows(
        outbox.select("conv_id", "turn", "history_length", "rewritten_query", "reply"),
        expected,
    )


def test_no_message_and_no_repeated_batch_rewrites_a_history(
    spark, folders, collection, tmp_path
):
    def files(output: str) -> set[tuple]:
        return {
            (path, path.stat().st_mtime_ns) for path in Path(output).rglob("*.parquet")
        }

    def start(feed, output):
        listings.append(files(output))
        return bot.start_bot(spark, feed, collection, output, STUB_ASSISTANT)

    listings = []
    last = [make_message(1, 4, "fourth", 2, 2), make_message(2, 2, "again", 2, 2)]
    output = run_with_restarts(
        tmp_path, "chat_messages", [*MESSAGE_BATCHES, last + SECOND_BATCH], start
    )
    expected = brute_force.Library(read_table_rows(folders["odd"], "articles")).replies(
        FIRST_BATCH + SECOND_BATCH + last
    )
    outbox = bot.read_outbox(spark, output)
    assert_rows(
        outbox.select("conv_id", "turn", "history_length", "rewritten_query", "reply"),
        expected,
    )
    assert listings[1] < listings[2] < listings[3] == files(output)


def test_a_message_leaves_no_copy_of_its_chats_transcript_in_the_scratch_folder(
    spark, tmp_path
):
    def scratch_files() -> set[Path]:
        walked = Path(get_scratch_root(spark).removeprefix("file:")).walk()
        return {folder / name for folder, _, names in walked for name in names}

    def start(feed, output):
        listings.append(scratch_files())
        return transcripts.start_transcripts(
            spark, feed, output, lambda: lambda history, _: str(len(history) > 10**6)
        )

    listings = []
    past = [
        make_message(1, turn, os.urandom(50_000).hex(), turn, turn)
        for turn in range(10)
    ]
    output = run_with_restarts(
        tmp_path,
        "chat_messages",
        [past, [make_message(1, 10, "and now", 10, 10)]],
        start,
        crash=False,
    )
    assert (
        sum(
            path.stat().st_size
            for path in scratch_files() - listings[-1]
            if path.exists()
        )
        < 50_000
    )
    assert_rows(
        transcripts.read_transcripts(spark, output)
        .filter("position = 21")
        .select("content"),
        [("True",)],
    )


def test_chats_travel_between_shards_and_take_long_backlogs_in_several_trips(
    spark, table, tmp_path
):
    topics = ["aaaaaaaa", "mmmmmmmm", "zzzzzzzz"]
    articles = list(
        enumerate(topic + extra for topic in topics for extra in "bcdefghij")
    )
    passages = build_collection(
        table("documents", articles), str(tmp_path), STUB_INDEXER
    )
    asked = [
        (1, topics[0]),
        (1, topics[0]),
        (1, topics[2]),
        (1, topics[1]),
        (2, topics[1]),
        (2, "what else"),
    ]
    messages = [
        make_message(conv_id, turn, 50 * text, turn, turn)
        for turn, (conv_id, text) in enumerate(asked)
    ]
    replies = answer_sequentially(
        table("chat_messages", messages).withColumnRenamed("text", "question"),
        bot.read_outbox(spark, str(tmp_path)),
        VectorIndex.build(passages, PASSAGE_KEY),
        STUB_ASSISTANT,
        tile_bytes=36_000,
        questions_per_trip=3,
    )
    expected = brute_force.Library(
        [{"doc_id": doc_id, "text": text} for doc_id, text in articles]
    ).replies(messages)
    assert_rows(
        replies.select("conv_id", "turn", "history_length", "rewritten_query", "reply"),
        expected,
    )


@pytest.mark.parametrize("turns", [0, 2])
def test_a_capped_history_shows_the_latest_exchanges_across_batches(
    spark, collection, tmp_path, turns
):
    def recall(history: str, question: str) -> str:
        if question == "b":
            raise RuntimeError("unavailable")
        return "".join(re.findall("human\n Content: (.)", history))

    def start_bot(feed, output):
        assistant = Assistant(
            standins.letter_encoder, lambda: recall, standins.responder
        )
        return bot.start_bot(
            spark, feed, collection, output, assistant, history_turns=turns
        )

    def start_transcripts(feed, output):
        return transcripts.start_transcripts(spark, feed, output, lambda: recall, turns)

    def run(start) -> str:
        (tmp_path / start.__name__).mkdir()
        return run_with_restarts(
            tmp_path / start.__name__,
            "chat_messages",
            [chat[:4], chat[3:]],
            start,
            crash=False,
        )

    chat = [
        make_message(1, turn, text, turn, turn) for turn, text in enumerate("abcdef")
    ]
    expected = [
        (turn, "abcdef"[max(turn - turns, 0) : turn]) for turn in (0, 2, 3, 4, 5)
    ]
    assert_rows(
        bot.read_outbox(spark, run(start_bot))
        .select("turn", "rewritten_query")
        .dropna(),
        expected,
    )
    entries = transcripts.read_transcripts(spark, run(start_transcripts))
    assert_rows(
        entries.filter("role = 'assistant'").select("turn", "content"), expected
    )
    assert_rows(entries.select("position"), zip(range(11)))


def test_the_bot_searches_a_stored_index_as_it_grows(spark, table, tmp_path):
    def start(feed, output):
        extend_collection(table("documents", [next(loads)]), collection, indexer)
        return bot.start_bot(spark, feed, collection, output, quoting)

    collection = str(tmp_path / "collection")
    indexer = Indexer(standins.letter_encoder, search_index=True)
    quoting = Assistant(
        standins.letter_encoder,
        standins.rewriter,
        lambda: lambda context, question: context,
        1,
    )
    loads = iter([(1, "aaa"), (2, "zzz")])
    deliveries = [[make_message(chat, 1, "zz", 1, 1)] for chat in (1, 2)]
    outbox = bot.read_outbox(
        spark,
        run_with_restarts(tmp_path, "chat_messages", deliveries, start, crash=False),
    )
    assert_rows(outbox.select("conv_id", "reply"), [(1, "aaa"), (2, "zzz")])


def test_a_restart_writes_the_lookup_of_authors_again_only_if_they_have_changed(
    spark, table, tmp_path
):
    def start(feed, output):
        paintings = table(
            "image_id bigint, filename string, eng_author string",
            [(1, "a", next(authors))],
        )
        return totals.start_object_totals(spark, feed, paintings, output)

    authors = iter(["Roe", "Roe", "Poe"])
    deliveries = [
        [(1, box_idx, 0, "dog", 0.5, 0.0, 0.0, 1.0, 1.0, make_timestamp(0))]
        for box_idx in range(3)
    ]
    output = run_with_restarts(tmp_path, "detections", deliveries, start, crash=False)
    assert_rows(
        totals.OBJECT_TOTALS.read(spark, output).select("author", "boxes"),
        [("Roe", 2), ("Poe", 1)],
    )
    assert len(list(Path(output, "lookups").rglob("*.parquet"))) == 2


def test_a_failing_model_does_not_stop_the_bot(spark, collection, tmp_path):
    def unavailable(background: str, question: str) -> str:
        raise RuntimeError("unavailable")

    def start(feed, output):
        assistant = Assistant(
            standins.letter_encoder, lambda: unavailable, lambda: unavailable
        )
        return bot.start_bot(spark, feed, collection, output, assistant)

    outbox = bot.read_outbox(
        spark,
        run_with_restarts(
            tmp_path, "chat_messages", [SECOND_BATCH], start, crash=False
        ),
    )
    expected = [
        (3, 0, None, "unavailable"),
        (1, len("\nRole: human\n Content: third"), None, "unavailable"),
    ]
    assert_rows(outbox.select("turn", "history_length", "reply", "error"), expected)


@pytest.mark.parametrize(
    ("refresh_seconds", "second_reply"), [(3600, "old text"), (0, "new text")]
)
def test_a_running_bot_survives_an_upload(
    spark, tmp_path, refresh_seconds, second_reply
):
    def arrive(table: str, number: int, row: tuple) -> None:
        (tmp_path / table).mkdir(exist_ok=True)
        pq.write_table(to_arrow(table, [row]), tmp_path / "arriving")
        (tmp_path / "arriving").rename(tmp_path / table / f"{number}.parquet")

    def upload(number: int, text: str) -> None:
        arrive("articles", number, (number, "source", make_timestamp(number), text))
        feed = Feed(str(tmp_path / "articles"))
        uploads.follow_uploads(
            spark, feed, collection, standins.letter_encoder, buckets=1
        )

    collection = str(tmp_path / "collection")
    output = str(tmp_path / "bot")
    quoting = Assistant(
        standins.letter_encoder,
        standins.rewriter,
        lambda: lambda context, question: context,
    )
    upload(1, "old text")
    arrive("chat_messages", 1, make_message(1, 1, "what", 1, 1))
    feed = Feed(str(tmp_path / "chat_messages"), "100 milliseconds")
    running = bot.start_bot(
        spark, feed, collection, output, quoting, refresh_seconds=refresh_seconds
    )
    try:
        running.processAllAvailable()
        upload(2, "new text")
        arrive("chat_messages", 2, make_message(1, 2, "and now", 2, 2))
        running.processAllAvailable()
        running.processAllAvailable()
    finally:
        running.stop()
    assert_rows(
        bot.read_outbox(spark, output).select("turn", "reply"),
        [(1, "old text"), (2, second_reply)],
    )


def test_a_batch_of_totals_writes_only_its_own_figures_between_compactions(
    spark, table, tmp_path
):
    counts = totals.RunningTotals("key int, n bigint", ["key"], compact_every=2)
    for batch_id in (0, 1, 2, 2, 3, 4, 4, 5, 5):
        counts.add(
            spark,
            str(tmp_path),
            table(counts.schema, [(batch_id, 1), (-1, 10)]),
            batch_id,
        )
        expected = [
            (-1, 10 * (batch_id + 1)),
            *((key, 1) for key in range(batch_id + 1)),
        ]
        assert_rows(counts.read(spark, str(tmp_path)), expected)
    assert sorted(pq.read_table(tmp_path / "totals" / "slot-1")["key"].to_pylist()) == [
        -1,
        5,
    ]


def test_a_small_batch_of_uploads_rewrites_no_stored_file(spark, tmp_path):
    def start(feed, output):
        listings.append(
            {
                (path, path.stat().st_mtime_ns)
                for path in Path(output, "chunks").rglob("*.parquet")
            }
        )
        return uploads.start_collection_updates(
            spark, feed, output, standins.letter_encoder, 2
        )

    listings = []
    first = [(n, f"source {n}", make_timestamp(1), "old") for n in range(100)]
    output = run_with_restarts(
        tmp_path,
        "articles",
        [first, [(100, "source 7", make_timestamp(2), "new")]],
        start,
    )
    ((added, _),) = listings[-1] - listings[1]
    assert listings[1] < listings[-1] and pq.read_table(added)[
        "doc_id"
    ].to_pylist() == [100, 100]
    assert_rows(
        read_passages(spark, output).groupBy("text").count(), [("old", 99), ("new", 1)]
    )

    uploads.follow_uploads(
        spark, Feed(str(tmp_path / "inbox")), output, standins.letter_encoder, buckets=2
    )
    stored = spark.read.parquet(f"{output}/chunks").filter("text IS NOT NULL")
    assert_rows(stored.groupBy("text").count(), [("old", 99), ("new", 1)])
    assert sum(path.exists() for path, _ in listings[1]) == 1


def test_a_crash_while_replaced_versions_are_dropped_loses_no_chunk(
    spark, tmp_path, monkeypatch
):
    def remove_and_crash(rows, folder):
        shutil.rmtree(Path(folder, "chunks", f"bucket={rows.first().bucket}"))
        raise RuntimeError("simulated crash")

    def upload(number: int, rows: list[tuple]):
        pq.write_table(to_arrow("articles", rows), inbox / f"{number}.parquet")
        return uploads.follow_uploads(
            spark, Feed(str(inbox)), output, standins.letter_encoder, buckets=2
        )

    inbox = tmp_path / "inbox"
    output = str(tmp_path / "output")
    inbox.mkdir()
    upload(0, [(n, f"source {n}", make_timestamp(1), "old") for n in range(20)])
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="simulated crash"
    ):
        patch.setattr(uploads, "_overwrite_buckets", remove_and_crash)
        upload(1, [(20, "source 7", make_timestamp(2), "new")])
    current = upload(
        2,
        [
            (21, "source 7", make_timestamp(0), "late"),
            (22, "source 8", make_timestamp(3), "new"),
        ],
    )
    stored = spark.read.parquet(f"{output}/chunks").filter("text IS NOT NULL")
    for chunks in (current, stored):
        assert_rows(chunks.groupBy("text").count(), [("old", 18), ("new", 2)])
    assert [
        path.parent.name for path in Path(output).glob("chunks.rewrites/*/rows")
    ] == ["number=1"]


def test_the_bot_keeps_its_copy_if_files_vanish_while_it_takes_the_next(
    spark, table, tmp_path, monkeypatch
):
    def build(text: str) -> None:
        build_collection(table("documents", [(1, text)]), collection, STUB_INDEXER)

    def read_during_a_rebuild(*location):
        if reads:
            build("interim text")
        reads.append(read_passages(*location))
        if len(reads) > 1:
            build("new text")
        return reads[-1]

    def start(feed, output):
        return bot.start_bot(
            spark, feed, collection, output, quoting, refresh_seconds=0
        )

    collection = str(tmp_path / "collection")
    reads = []
    quoting = Assistant(
        standins.letter_encoder,
        standins.rewriter,
        lambda: lambda context, question: context,
    )
    build("old text")
    monkeypatch.setattr(bot, "read_passages", read_during_a_rebuild)
    output = run_with_restarts(
        tmp_path,
        "chat_messages",
        [[make_message(1, 1, "what", 1, 1)]],
        start,
        crash=False,
    )
    assert len(reads) == 2 and collect_sorted_rows(
        bot.read_outbox(spark, output), "reply"
    ) == [("old text",)]
