"""End-to-end jobs run with stub models on a folder of input tables. Each writes to a new shared scratch folder."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from artloom import standins
from artloom.catalog.download_folder import DownloadFolder
from artloom.catalog.selection import Selection
from artloom.catalog.tables import read_catalog
from artloom.catalog.training import TrainingForm
from artloom.plans.attribution import train_and_evaluate_attribution
from artloom.plans.download import run_session
from artloom.plans.inventory import build_inventory
from artloom.plans.knowledge_base import (
    Indexer,
    build_collection,
    extend_collection,
    look_up,
    search_collection,
    write_answers,
)
from artloom.plans.picture_analysis import analyze_images
from artloom.plans.reports import write_face_report
from artloom.plans.restyling import write_restyled_clips
from artloom.plans.training_set import build_training_set
from artloom.retrieval.answering import Assistant
from artloom.retrieval.history import build_chat_history
from artloom.sources.scratch import new_scratch_path
from artloom.sources.tables import read_table, ensure_parallelism
from artloom.streaming.routing import route_messages
from artloom.video.queries import NEGATIVE_PROMPTS, POSITIVE_PROMPTS
from artloom.video.styling import Prompt, Stylist

TRAINING_ARTISTS = ("Quelvor, Anzeth", "Zostrané, Ilvok")
FIRST_LOAD_FILTER = "added_at < TIMESTAMP '2025-03-01 00:00:00 UTC'"
SAMPLE_QUESTIONS = (
    "What role do the interviews play?",
    "What is this article about?",
    "How are you doing?",
    "",
)
STUB_INDEXER = Indexer(standins.letter_encoder)
STUB_ASSISTANT = Assistant(
    standins.letter_encoder, standins.rewriter, standins.responder
)


def fetch_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Download every image that has a URL, using only the images table, and return the logged results."""
    folder = DownloadFolder(spark, new_scratch_path(spark, "download"))
    run_session(
        read_catalog(spark, sf_dir, ["images"]),
        folder,
        load_fetcher=standins.image_server,
    )
    return folder.log().filter("uuid IS NOT NULL").drop("error", "session")


def repeat_download_session(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run two download sessions with overlapping selections in one folder and return each image's final state."""
    catalog = read_catalog(spark, sf_dir, ["images", "objects"])
    folder = DownloadFolder(spark, new_scratch_path(spark, "download"))
    for session_no, classifications in enumerate(
        [("Painting", "Print"), ("Print", "Drawing")], start=1
    ):
        load_fetcher = partial(
            standins.image_server, digit=session_no, body=str(session_no).encode()
        )
        run_session(catalog, folder, Selection(classifications), load_fetcher)
    file_contents = folder.files().selectExpr(
        "path AS filename", "string(content) AS stored_body"
    )
    state = folder.history().join(file_contents, "filename", "left")
    return state.select("uuid", "attempts", "last_status", "stored_body", "in_manifest")


def prepare_training_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write two artists' downloaded paintings as 512x512 float16 arrays scaled to [0, 1]; return their statistics."""
    files = read_table(spark, sf_dir, "image_files")
    catalog = read_catalog(spark, sf_dir)
    image_format = TrainingForm(dtype="float16")
    return build_training_set(
        files,
        catalog,
        TRAINING_ARTISTS,
        new_scratch_path(spark, "training"),
        image_format,
    )


def analyze_collection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect objects and analyse faces in every painting, and return each painting's counts."""
    archive = ensure_parallelism(read_table(spark, sf_dir, "paintings"), "image_id")
    folder = new_scratch_path(spark, "analysis")
    return analyze_images(archive, folder, standins.detector, standins.face_model).drop(
        "analyzed_in"
    )


def inventory_objects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a detector with a custom vocabulary on every painting and rank its classes by bounding box count."""
    archive = ensure_parallelism(read_table(spark, sf_dir, "paintings"), "image_id")
    folder = new_scratch_path(spark, "inventory")
    return build_inventory(
        archive, folder, standins.numbering_detector, standins.NUMBERED_CLASSES
    )


def face_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all face reports and return the summary metrics."""
    return write_face_report(
        read_table(spark, sf_dir, "face_results"),
        new_scratch_path(spark, "face-report"),
    )["headline"]


def attribute_authors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a classifier for the top five authors and return its predictions on the held-out paintings."""
    paintings = read_table(spark, sf_dir, "paintings")
    detections = read_table(spark, sf_dir, "detections")
    return train_and_evaluate_attribution(
        paintings, detections, new_scratch_path(spark, "attribution")
    ).predictions


def build_knowledge_base(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index all articles and return the stored collection."""
    return build_collection(
        _read_articles(spark, sf_dir),
        new_scratch_path(spark, "collection"),
        STUB_INDEXER,
    ).drop("load_no")


def extend_knowledge_base(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the articles added before March 2025, then load the rest twice, and return the stored collection."""
    articles = _read_articles(spark, sf_dir)
    folder = new_scratch_path(spark, "collection")
    is_first_load = F.expr(FIRST_LOAD_FILTER)
    for load_no, load_filter in (
        (1, is_first_load),
        (2, ~is_first_load),
        (2, ~is_first_load),
    ):
        collection = extend_collection(
            articles.filter(load_filter), folder, STUB_INDEXER, load_no
        )
    return collection.select("chunk_id", "load_no", "text", "embedding")


def index_knowledge_base(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a collection and its search index in two loads, then retrieve five passages for every chat question."""
    articles = _read_articles(spark, sf_dir)
    folder = new_scratch_path(spark, "collection")
    for load_filter in (FIRST_LOAD_FILTER, f"NOT {FIRST_LOAD_FILTER}"):
        extend_collection(
            articles.filter(load_filter),
            folder,
            replace(STUB_INDEXER, search_index=True),
        )
    routed = route_messages(read_table(spark, sf_dir, "chat_messages"))
    questions = routed.selectExpr("conv_id", "turn", "question AS text").filter(
        "text IS NOT NULL"
    )
    return search_collection(questions, folder, standins.letter_encoder)


def lookup_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index all articles once, then retrieve five passages for each of the ``SAMPLE_QUESTIONS`` separately."""
    folder = new_scratch_path(spark, "collection")
    build_collection(
        _read_articles(spark, sf_dir), folder, replace(STUB_INDEXER, search_index=True)
    )

    def retrieve_passages(lookup_no: int, question: str) -> DataFrame:
        hits = look_up(spark, folder, standins.letter_encoder, question)
        return hits.select(
            F.lit(lookup_no).alias("lookup_no"), F.lit(question).alias("question"), "*"
        )

    return reduce(
        DataFrame.union,
        (retrieve_passages(*args) for args in enumerate(SAMPLE_QUESTIONS, start=1)),
    )


def answer_questions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index all articles, use them to answer every question in the conversations, and return the written answers."""
    folder = new_scratch_path(spark, "answers")
    build_collection(
        _read_articles(spark, sf_dir), f"{folder}/collection", STUB_INDEXER
    )
    questions = build_chat_history(read_table(spark, sf_dir, "conversations"))
    return write_answers(
        questions, f"{folder}/collection", folder, STUB_ASSISTANT
    ).drop("error")


def restyle_videos(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a restyled clip for every video and prompt pair, and return the list of clips."""
    videos = read_table(spark, sf_dir, "videos")
    folder = new_scratch_path(spark, "clips")
    style_config = Stylist(standins.style_model, standins.unchanged_control)
    return write_restyled_clips(
        videos, POSITIVE_PROMPTS, NEGATIVE_PROMPTS, folder, style_config
    ).drop("error")


def restyle_video_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restyle the encoded videos at full length for two pairs of labelled prompts, and return the list of clips."""
    return write_restyled_clips(
        ensure_parallelism(read_table(spark, sf_dir, "video_files"), "video_id"),
        [
            Prompt("warm evening light", "warm"),
            Prompt("black ink lines on rough grey paper", "ink"),
        ],
        [Prompt("fog", "hazy"), Prompt("crooked shapes", "bent")],
        new_scratch_path(spark, "clips"),
        Stylist(standins.brightening_model, standins.inverting_control),
        load_decoder=standins.run_length_decoder,
        max_frames=None,
        width=260,
    ).drop("error")


def _read_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, sf_dir, "articles"), "doc_id")
