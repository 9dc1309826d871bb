"""Tests that CLI jobs can be chained, each reading the previous job's output."""

import shlex

import pytest

from artloom.catalog.tables import read_catalog, write_catalog_csv
from artloom.cli import main
from artloom.sources.csv_files import write_csv
from artloom.sources.tables import read_table
from artloom.streaming.bot import read_outbox

ENCODER_ARGS = "--encoder artloom.standins:letter_encoder"
ASSISTANT_ARGS = f"{ENCODER_ARGS} --rewriter artloom.standins:rewriter --answerer artloom.standins:responder"


@pytest.fixture
def run(spark, folders, tmp_path, capsys):
    """Provide a CLI runner that returns stdout. IN expands to the input directory and OUT to a temporary one."""

    def run_command(command_line: str) -> str:
        path_aliases = {"IN": folders["odd"], "OUT": str(tmp_path)}
        arg_parts = (arg.partition("/") for arg in shlex.split(command_line))
        main(
            [
                path_aliases.get(prefix, prefix) + sep + rest
                for prefix, sep, rest in arg_parts
            ],
            spark,
        )
        return capsys.readouterr().out

    return run_command


def test_catalog_commands(spark, folders, tmp_path, run):
    write_catalog_csv(spark, read_catalog(spark, folders["odd"]), str(tmp_path / "csv"))
    options = (
        "--classification Painting --no-studies --fetcher artloom.standins:image_server"
    )
    download_cmd = f"download OUT/csv OUT/download {options}"
    assert "images_final" in run(f"{download_cmd} --dry-run")
    assert ".jpg" in run(download_cmd)
    image_count = int(run("unpack OUT/download OUT/files --what images").split()[0])
    assert image_count == len(list((tmp_path / "files").glob("*.jpg"))) > 0
    run("adopt OUT/files OUT/adopted")
    assert "KEPT" in run(f"download OUT/csv OUT/adopted {options} --resume ppm")
    assert f"{image_count} image files" in run(
        "reconcile OUT/download OUT/csv OUT/reconciled"
    )
    assert "Quelvor" in run(
        "training-set OUT/download OUT/csv OUT/training --artist 'Quelvor, Anzeth'"
    )
    assert "Quelvor" in run("search-artists OUT/csv --term quelvor")
    assert "works_count" in run("--show 3 top-artists OUT/csv")
    assert "SUCCESS" in run("load-log OUT/download/download_log.txt OUT/attempts")
    assert ".jpg" in run("load-pictures OUT/files OUT/packed --pattern '**/*.jpg'")
    model_args = (
        "--detector artloom.standins:detector --face-model artloom.standins:face_model"
    )
    assert "Quelvor" in run(
        f"compare-artists OUT/download OUT/csv OUT/compared {model_args}"
    )


def test_image_commands(spark, folders, tmp_path, run):
    write_csv(
        read_table(spark, folders["odd"], "paintings").drop("content"),
        str(tmp_path),
        "descriptions",
    )
    run(
        "analyze IN/paintings.parquet OUT/a "
        "--detector artloom.standins:detector --face-model artloom.standins:face_model"
    )
    assert "100.0" in run("face-report OUT/a/face_results OUT/faces")
    assert "animals" in run(
        "composition-report OUT/descriptions.csv OUT/a/detections IN/detector_classes.parquet OUT/report"
    )


def test_retrieval_commands(spark, folders, tmp_path, run):
    assert "chunk_id" in run(
        f"index IN/articles.parquet OUT/collection {ENCODER_ARGS} --search-index"
    )
    assert "distance" in run(
        f"look-up OUT/collection 'What is this about?' {ENCODER_ARGS}"
    )
    assert "best_docs" in run(
        f"answer IN/conversations.parquet OUT/collection OUT/answers {ASSISTANT_ARGS}"
    )
    for name in ("articles", "chat_messages"):
        read_table(spark, folders["odd"], name).write.parquet(str(tmp_path / name))
    run(f"follow-uploads OUT/articles OUT/current {ENCODER_ARGS} --buckets 2")
    run(f"bot OUT/chat_messages OUT/current OUT/bot {ASSISTANT_ARGS}")
    assert read_outbox(spark, str(tmp_path / "bot")).count() > 0


def test_video_commands(tmp_path, run):
    model_args = "--model artloom.standins:style_model --control artloom.standins:unchanged_control"
    assert "ink_blur_0-0.mp4" in run(
        f"restyle IN/videos.parquet OUT/clips --positive ink --negative blur {model_args}"
    )
    run("unpack OUT/clips OUT/files --what clips")
    assert (tmp_path / "files" / "ink_blur_0-0.mp4").stat().st_size > 0


def test_load_and_attribution_commands(spark, folders, tmp_path, run):
    write_catalog_csv(spark, read_catalog(spark, folders["odd"]), str(tmp_path / "csv"))
    run("load-catalog OUT/csv OUT/tables")
    assert read_catalog(spark, str(tmp_path / "tables")).objects.count() == 16

    paintings = read_table(spark, folders["odd"], "paintings")
    write_csv(paintings.drop("content"), str(tmp_path), "descriptions")
    run("load-archive OUT/descriptions.csv OUT/no-pictures OUT/tables")
    assert (
        read_table(spark, str(tmp_path / "tables"), "paintings").count()
        == paintings.count()
    )
    assert "accuracy" in run(
        "attribute OUT/tables/paintings.parquet IN/detections.parquet OUT/attribution"
    )


def test_commands_on_partial_catalogs(spark, folders, tmp_path, run):
    catalog = read_catalog(spark, folders["odd"])
    export_dir = str(tmp_path / "csv")
    download_cmd = "download OUT/csv OUT/download --classification Print --fetcher artloom.standins:image_server"
    write_csv(catalog.images, export_dir, "published_images")
    unfiltered_output = run(download_cmd)
    assert "Switched off" in unfiltered_output and "Untitled" in unfiltered_output
    write_csv(catalog.objects, export_dir, "objects")
    filtered_output = run(f"{download_cmd} --images OUT/csv/published_images.csv")
    assert (
        "Print" in filtered_output
        and "Switched off" not in filtered_output
        and "Painting" not in filtered_output
    )
    write_csv(catalog.constituents, export_dir, "constituents")
    assert "Quelvor" in run("search-artists OUT/csv --term quelvor --no-counts")


def test_commands_with_custom_classes_labels_and_sizes(run):
    detector_args = "--detector artloom.standins:numbering_detector --classes artloom.standins:NUMBERED_CLASSES"
    assert "kind 1" in run(
        f"inventory IN/paintings.parquet OUT/inventory {detector_args}"
    )
    assert "ok" in run(
        f"analyze IN/paintings.parquet OUT/a {detector_args} --face-model artloom.standins:face_model"
    )
    model_args = "--model artloom.standins:style_model --decoder artloom.standins:run_length_decoder"
    options = "--positive 'ink=black lines' --negative fog --width 24 --max-frames 0"
    output = run(
        f"restyle IN/video_files.parquet OUT/clips {options} {model_args}"
    ).replace(" ", "")
    assert "|ok|150|10.0|24|32|" in output and "ink_fog_7-0.mp4" in output
