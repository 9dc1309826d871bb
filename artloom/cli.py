"""Command-line interface: ``python -m artloom JOB ...``.

Models and codecs are specified as ``module:attribute``, for example ``artloom.standins:detector``.
"""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from artloom.catalog.download_folder import DownloadFolder
from artloom.catalog.fetching import FetchLimits, http_fetcher
from artloom.catalog.reconciliation import render_list_files
from artloom.catalog.selection import (
    STUDY_SUBCLASSIFICATIONS,
    Selection,
    compute_selection_funnel,
)
from artloom.catalog.tables import (
    TABLE_NAMES,
    get_export_path,
    read_catalog_csv,
    read_catalog_files,
)
from artloom.catalog.training import TrainingForm
from artloom.functions.pictures import (
    is_complete_jpeg,
    is_complete_picture,
    is_complete_ppm,
)
from artloom.media.ppm import PPM
from artloom.paintings.archive import load_archive
from artloom.paintings.features import DETECTOR_CLASSES
from artloom.paintings.findings import IMAGES_PER_BATCH
from artloom.paintings.folders import load_picture_folders
from artloom.plans import catalog_jobs, download, knowledge_base, reports
from artloom.plans.artist_comparison import compare_downloaded_artists
from artloom.plans.attribution import train_and_evaluate_attribution
from artloom.plans.inventory import build_inventory
from artloom.plans.picture_analysis import analyze_images
from artloom.plans.restyling import write_restyled_clips
from artloom.plans.training_set import build_training_set
from artloom.retrieval.answering import Assistant
from artloom.retrieval.history import build_chat_history
from artloom.session import build_session
from artloom.sources.loose_files import list_files, read_files, write_files
from artloom.sources.paths import exists
from artloom.sources.schemas import SCHEMAS
from artloom.sources.tables import write_table
from artloom.streaming.bot import start_bot
from artloom.streaming.feeds import Feed
from artloom.streaming.uploads import BUCKETS, follow_uploads
from artloom.video.clips import lossless_encoder
from artloom.video.preparation import MODEL_WIDTH
from artloom.video.styling import MAX_CLIP_FRAMES, Prompt, Stylist, edge_control

Job = Callable[[SparkSession, Namespace], DataFrame | None]

_COMPLETENESS_CHECKS = {
    "any": is_complete_picture,
    "jpeg": is_complete_jpeg,
    "ppm": is_complete_ppm,
}
_JOBS: list[tuple[Job, str, dict[str, dict]]] = []

_FLAG_OPTION = {"action": "store_true"}
_LIST_OPTION = {"action": "append", "default": []}
_REQUIRED_LIST_OPTION = {"action": "append", "required": True}
_MODEL_OPTION = {"type": resolve_name, "required": True, "metavar": "MODULE:LOADER"}
_ASSISTANT_OPTIONS = {
    "encoder": _MODEL_OPTION,
    "rewriter": _MODEL_OPTION,
    "answerer": _MODEL_OPTION,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the requested job and print the first rows of its result."""
    parser = ArgumentParser(prog="artloom", description=__doc__)
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, positional_args, options in _JOBS:
        command_name = job.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            command_name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for arg_name in positional_args.split():
            subparser.add_argument(arg_name)
        for name, settings in options.items():
            subparser.add_argument(f"--{name.replace('_', '-')}", **settings)
    args = parser.parse_args(argv)
    result = args.job(spark or build_session(), args)
    if result is not None:
        result.show(args.show, truncate=60)


def _register_job(positional_args: str, **options: dict) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _JOBS.append((job, positional_args, options))
        return job

    return register


def _plugin_option(default: object) -> dict:
    return {"type": resolve_name, "default": default, "metavar": "MODULE:NAME"}


def _int_option(default: int | None) -> dict:
    return {"type": int, "default": default}


def _read(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


@_register_job("catalog output")
def _load_catalog(spark: SparkSession, args: Namespace) -> None:
    """Convert the catalog's CSV exports to typed Parquet tables."""
    catalog_jobs.load_catalog(spark, args.catalog, args.output)


@_register_job(
    "catalog output",
    classification=_LIST_OPTION,
    exclude=_LIST_OPTION,
    no_studies=_FLAG_OPTION,
    artist=_LIST_OPTION,
    literal=_FLAG_OPTION,
    dry_run=_FLAG_OPTION | {"help": "only count what each filter leaves"},
    resume={
        "choices": list(_COMPLETENESS_CHECKS),
        "nargs": "?",
        "const": "any",
        "help": "keep the complete stored files",
    },
    fetcher=_plugin_option(http_fetcher),
    concurrency=_int_option(FetchLimits.concurrency),
    unit_images=_int_option(FetchLimits.unit_images),
    **{
        key: {"metavar": "CSV", "help": "instead of the catalog folder's file"}
        for key in TABLE_NAMES
    },
)
def _download(spark: SparkSession, args: Namespace) -> DataFrame:
    """Download the selected catalog images and write a log and manifest. Only the images table is required."""
    default_paths = {
        key: get_export_path(spark, args.catalog, key) for key in TABLE_NAMES
    }
    input_paths = {
        key: path
        for key, path in default_paths.items()
        if key == "images" or args.dry_run or exists(spark, path)
    }
    catalog = read_catalog_files(
        spark,
        **{key: getattr(args, key) or input_paths.get(key) for key in TABLE_NAMES},
    )
    excluded = [*args.exclude, *(STUDY_SUBCLASSIFICATIONS if args.no_studies else ())]
    requested_selection = Selection(
        args.classification, excluded, args.artist, args.literal
    )
    selection = requested_selection.supported_by(catalog)
    folder = DownloadFolder(spark, args.output)
    for line in sorted(set(requested_selection.describe()) - set(selection.describe())):
        print(f"Switched off, because its catalog file is missing: {line}")
    limits = FetchLimits(concurrency=args.concurrency, unit_images=args.unit_images)
    if args.dry_run:
        return compute_selection_funnel(catalog, selection)
    if args.resume:
        return download.resume_session(
            catalog,
            folder,
            selection,
            args.fetcher,
            limits,
            _COMPLETENESS_CHECKS[args.resume],
        )
    download.run_session(catalog, folder, selection, args.fetcher, limits)
    return folder.manifest()


@_register_job("old_catalog new_catalog output")
def _compare_catalogs(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the images that were added, removed or moved, or whose metadata changed."""
    return catalog_jobs.compare_catalogs(
        spark, args.old_catalog, args.new_catalog, args.output
    )


@_register_job("log output")
def _load_log(spark: SparkSession, args: Namespace) -> DataFrame:
    """Parse a text download log into a table of download attempts."""
    return catalog_jobs.load_download_log(spark, args.log, args.output)


@_register_job("files downloads")
def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Import existing image files into a download folder, so that a resumed download keeps them."""
    DownloadFolder(spark, args.downloads).adopt(
        read_files(list_files(spark, args.files))
    )


@_register_job("downloads catalog output")
def _reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile downloaded files with the catalog and write the export and per-artist counts and lists."""
    result = catalog_jobs.reconcile_downloads(
        spark, args.downloads, args.catalog, args.output
    )
    print(f"{result.image_files} image files")
    return result.images_per_artist.orderBy("images", ascending=False)


@_register_job(
    "catalog", term=_LIST_OPTION, literal=_FLAG_OPTION, no_counts=_FLAG_OPTION
)
def _search_artists(spark: SparkSession, args: Namespace) -> DataFrame:
    """Search the collection's artists by name, or list them all if no term is given."""
    if args.no_counts:
        return catalog_jobs.look_up_artists(
            spark, args.catalog, args.term or [""], args.literal
        )
    return catalog_jobs.search_catalog(
        spark, args.catalog, args.term or [""], args.literal
    ).orderBy("rank", "term")


@_register_job("catalog")
def _top_artists(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the constituents with the most artist credits."""
    return catalog_jobs.rank_catalog_artists(spark, args.catalog, args.show)


@_register_job(
    "downloads catalog output",
    artist=_REQUIRED_LIST_OPTION,
    side=_int_option(512),
    codec=_plugin_option(PPM),
)
def _training_set(spark: SparkSession, args: Namespace) -> DataFrame:
    """Resize and normalise the named artists' downloaded paintings."""
    files = DownloadFolder(spark, args.downloads).files()
    catalog = read_catalog_csv(spark, args.catalog)
    return build_training_set(
        files, catalog, args.artist, args.output, TrainingForm(args.side), args.codec
    )


@_register_job("descriptions pictures output")
def _load_archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a metadata CSV and the image files it references into paintings.parquet."""
    return load_archive(spark, args.pictures, args.output, args.descriptions).drop(
        "content"
    )


@_register_job(
    "root output",
    pattern=_REQUIRED_LIST_OPTION
    | {"help": "such as 'faces/*/happy/*.jpg' or '**/*.jpg'"},
)
def _load_pictures(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load images from nested class folders into the pictures table, using the folder names as labels."""
    return load_picture_folders(spark, args.root, args.pattern, args.output).drop(
        "content"
    )


@_register_job(
    "paintings output",
    detector=_MODEL_OPTION,
    classes=_plugin_option(DETECTOR_CLASSES),
    face_model=_MODEL_OPTION,
    sample=_int_option(None),
    face_crops=_FLAG_OPTION,
    instalment=_int_option(IMAGES_PER_BATCH)
    | {"help": "how many pictures are analysed between two commits"},
    codec=_plugin_option(PPM),
)
def _analyze(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run object detection and face analysis on the paintings. Subsequent runs are incremental."""
    paintings = _read(spark, args.paintings, "paintings")
    options = {
        "sample_size": args.sample,
        "store_face_crops": args.face_crops,
        "codec": args.codec,
    }
    model_args = args.detector, args.face_model, args.classes
    return analyze_images(
        paintings,
        args.output,
        *model_args,
        instalment_pictures=args.instalment,
        **options,
    )


@_register_job(
    "downloads catalog output",
    detector=_MODEL_OPTION,
    classes=_plugin_option(DETECTOR_CLASSES),
    face_model=_MODEL_OPTION,
    codec=_plugin_option(PPM),
)
def _compare_artists(spark: SparkSession, args: Namespace) -> DataFrame:
    """Detect people and faces in the downloaded images and aggregate the results by catalog artist."""
    model_args = args.detector, args.face_model, args.classes, args.codec
    artist_stats = compare_downloaded_artists(
        spark, args.downloads, args.catalog, args.output, *model_args
    )
    return artist_stats.orderBy("pictures", ascending=False)


@_register_job(
    "paintings output",
    detector=_MODEL_OPTION,
    classes=_plugin_option(DETECTOR_CLASSES),
    codec=_plugin_option(PPM),
)
def _inventory(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rank a detector's classes by how often they appear in the paintings."""
    paintings = _read(spark, args.paintings, "paintings")
    return build_inventory(
        paintings, args.output, args.detector, args.classes, args.codec
    ).orderBy("rank")


@_register_job(
    "descriptions detections classes output",
    authors=_int_option(5),
    sample=_int_option(None),
)
def _composition_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare the top authors by the objects detected in their paintings."""
    tables = _read(spark, args.detections, "detections"), _read(
        spark, args.classes, "detector_classes"
    )
    report_tables = reports.write_composition_report(
        spark, args.descriptions, *tables, args.output, args.authors, args.sample
    )
    return report_tables["traits"].orderBy("trait", "author_rank")


@_register_job("face_results output")
def _face_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the distributions of emotion, gender and age."""
    return reports.write_face_report(
        _read(spark, args.face_results, "face_results"), args.output
    )["headline"]


@_register_job("paintings detections output", authors=_int_option(5))
def _attribute(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a classifier for the top authors and report its accuracy on held-out paintings."""
    tables = _read(spark, args.paintings, "paintings"), _read(
        spark, args.detections, "detections"
    )
    return train_and_evaluate_attribution(*tables, args.output, args.authors).accuracy


@_register_job(
    "articles collection",
    encoder=_MODEL_OPTION,
    converter=_plugin_option(None),
    extend=_FLAG_OPTION,
    search_index=_FLAG_OPTION,
)
def _index(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build or extend a vector collection from a table of doc_id and text."""
    index_articles = (
        knowledge_base.extend_collection
        if args.extend
        else knowledge_base.build_collection
    )
    indexer = knowledge_base.Indexer(
        args.encoder, args.converter, search_index=args.search_index
    )
    return index_articles(spark.read.parquet(args.articles), args.collection, indexer)


@_register_job(
    "questions collection output", encoder=_MODEL_OPTION, passages=_int_option(5)
)
def _search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrieve passages from a collection's search index for each query in a table."""
    hits = knowledge_base.search_collection(
        spark.read.parquet(args.questions), args.collection, args.encoder, args.passages
    )
    return write_table(hits, args.output, "hits")


@_register_job(
    "collection question",
    encoder=_MODEL_OPTION,
    passages=_int_option(5),
    slack={"type": float, "default": 1.25},
)
def _look_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrieve the approximate nearest passages for one question, each within SLACK times the optimal distance."""
    return knowledge_base.look_up(
        spark, args.collection, args.encoder, args.question, args.passages, args.slack
    )


@_register_job(
    "conversations collection output",
    **_ASSISTANT_OPTIONS,
    concurrency=_int_option(None),
)
def _answer(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer each question in a conversations table using a vector collection."""
    questions = build_chat_history(_read(spark, args.conversations, "conversations"))
    assistant = Assistant(args.encoder, args.rewriter, args.answerer)
    return knowledge_base.write_answers(
        questions, args.collection, args.output, assistant, args.concurrency
    )


@_register_job(
    "uploads collection",
    encoder=_MODEL_OPTION,
    buckets=_int_option(BUCKETS),
    every={"metavar": "INTERVAL"},
)
def _follow_uploads(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream uploads from a folder to keep a vector collection up to date."""
    return follow_uploads(
        spark,
        Feed(args.uploads, args.every),
        args.collection,
        args.encoder,
        buckets=args.buckets,
    )


@_register_job(
    "messages collection output",
    **_ASSISTANT_OPTIONS,
    history_turns=_int_option(None),
    every={"metavar": "INTERVAL"},
)
def _bot(spark: SparkSession, args: Namespace) -> None:
    """Answer the chat messages that arrive in a folder, and append the replies to an outbox."""
    source = Feed(args.messages, args.every)
    assistant = Assistant(args.encoder, args.rewriter, args.answerer)
    start_bot(
        spark,
        source,
        args.collection,
        args.output,
        assistant,
        history_turns=args.history_turns,
    ).awaitTermination()


@_register_job(
    "videos output",
    positive=_REQUIRED_LIST_OPTION,
    negative=_REQUIRED_LIST_OPTION,
    model=_MODEL_OPTION,
    control=_plugin_option(edge_control),
    encoder=_plugin_option(lossless_encoder),
    decoder=_plugin_option(None),
    seed=_int_option(42),
    width=_int_option(MODEL_WIDTH),
    max_frames=_int_option(MAX_CLIP_FRAMES)
    | {"help": "0 keeps videos at their full length"},
)
def _restyle(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write one restyled clip per video and prompt pair. Specify each prompt as TEXT or LABEL=TEXT."""
    videos = spark.read.parquet(args.videos)
    style_config = Stylist(args.model, args.control, args.seed)
    prompts = (
        [_parse_prompt(spec) for spec in specs]
        for specs in (args.positive, args.negative)
    )
    size_options = {"max_frames": args.max_frames or None, "width": args.width}
    return write_restyled_clips(
        videos,
        *prompts,
        args.output,
        style_config,
        args.encoder,
        args.decoder,
        **size_options,
    )


def _parse_prompt(spec: str) -> Prompt:
    label, separator, text = spec.partition("=")
    return Prompt(text if separator else spec, label)


@_register_job(
    "job_output folder",
    what={"choices": ["images", "lists", "clips"], "required": True},
)
def _unpack(spark: SparkSession, args: Namespace) -> None:
    """Export downloaded images, reconciliation lists or restyled clips as individual files."""
    if args.what == "images":
        files = DownloadFolder(spark, args.job_output).files()
    elif args.what == "lists":
        files = render_list_files(spark.read.parquet(f"{args.job_output}/artist_lists"))
    else:
        files = (
            spark.read.parquet(f"{args.job_output}/clips")
            .filter("error IS NULL")
            .withColumnRenamed("name", "path")
        )
    print(f"{write_files(files, args.folder)} files written")
