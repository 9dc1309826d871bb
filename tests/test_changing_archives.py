"""Tests that incremental analysis matches a full recompute and runs inference only on new or changed images."""

from pathlib import Path

import pytest

from artloom import standins
from artloom.catalog.download_folder import DownloadFolder
from artloom.catalog.tables import Catalog, write_catalog_csv
from artloom.plans.artist_comparison import compare_downloaded_artists
from artloom.plans.picture_analysis import analyze_images
from tests.compare import assert_rows, collect_sorted_rows
from tests.inspection import FileCounter
from tests.odd_tables import make_timestamp, ppm

ARCHIVE_SCHEMA = "image_id bigint, filename string, eng_author string, content binary"
IMAGE_ROWS = [(n, f"{n}.jpg", "Roe", ppm(6 + n, 5)) for n in range(24)]


def counting_detector(counter: FileCounter, most: int = 1000):
    """Return a loader for a stub detector that counts its calls and fails permanently after ``most`` images."""

    class PowerCut(BaseException):
        pass

    def detect(image):
        if counter.value >= most:
            raise PowerCut
        counter.add(1)
        return standins.detector()(image)

    counter.add(0)
    return lambda: detect


def read_output_tables(spark, output_dir: Path) -> dict[str, list[tuple]]:
    table_names = ("crops", "detections", "face_results", "faces", "paintings")
    return {
        name: collect_sorted_rows(
            spark.read.parquet(str(output_dir / name)).drop("analyzed_in", "instalment")
        )
        for name in table_names
    }


def test_incremental_analysis_matches_full_recompute(spark, table, tmp_path):
    def analyze(rows: list[tuple], folder: str) -> dict[int, int]:
        summary = analyze_images(
            table(ARCHIVE_SCHEMA, rows),
            str(tmp_path / folder),
            detector,
            standins.face_model,
        )
        return dict(collect_sorted_rows(summary, "image_id", "analyzed_in"))

    def get_file_mtimes() -> set[tuple]:
        return {
            (path, path.stat().st_mtime_ns)
            for path in (tmp_path / "kept").rglob("*.parquet")
        }

    detector = counting_detector(calls := FileCounter(tmp_path / "seen"))
    # Simulate corrupt records: null content, empty content and non-image content.
    initial_rows = [
        *IMAGE_ROWS[:16],
        (30, "a", None, None),
        (31, "b", None, None),
        (32, "c", None, b"junk"),
    ]
    content_update = (4, "4.jpg", "Roe", ppm(9, 9))
    metadata_update = (5, "renamed.jpg", "Poe", ppm(11, 5))
    duplicate = (40, *IMAGE_ROWS[7][1:])
    moved = [(n, f"new/no. {n}.jpg", *rest) for n, _, *rest in IMAGE_ROWS[6:10]]
    updated_rows = [
        content_update,
        duplicate,
        metadata_update,
        *moved,
        *IMAGE_ROWS[10:],
        initial_rows[16],
        (31, "b", None, b""),
        initial_rows[18],
    ]

    assert set(analyze(initial_rows, "kept").values()) == {1} and calls.value == 16
    runs = analyze(updated_rows, "kept")
    assert (
        runs
        == {
            row[0]: 2 if row[0] in (4, 40, 31, *range(16, 24)) else 1
            for row in updated_rows
        }
        and calls.value == 26
    )
    mtimes_before = get_file_mtimes()
    assert (
        analyze(updated_rows, "kept") == runs
        and calls.value == 26
        and get_file_mtimes() == mtimes_before
    )
    analyze(updated_rows, "fresh")
    assert read_output_tables(spark, tmp_path / "kept") == read_output_tables(
        spark, tmp_path / "fresh"
    )
    assert analyze([], "kept") == {} and not list(
        (tmp_path / "kept" / "crops").rglob("*.parquet")
    )


def test_interrupted_analysis_preserves_completed_batches(spark, table, tmp_path):
    def analyze(folder: str, detector, **options) -> list[tuple]:
        summary = analyze_images(
            archive, str(tmp_path / folder), detector, standins.face_model, **options
        )
        return collect_sorted_rows(summary.drop("analyzed_in"))

    archive = table(ARCHIVE_SCHEMA, IMAGE_ROWS)
    initial_calls = FileCounter(tmp_path / "before")
    resume_calls = FileCounter(tmp_path / "after")
    with pytest.raises(Exception, match="PowerCut"):
        analyze(
            "stopped", counting_detector(initial_calls, most=18), instalment_pictures=4
        )
    resumed = analyze("stopped", counting_detector(resume_calls), instalment_pictures=4)
    assert resumed == analyze("fresh", standins.detector) and resume_calls.value <= 12
    assert read_output_tables(spark, tmp_path / "stopped") == read_output_tables(
        spark, tmp_path / "fresh"
    )


@pytest.mark.parametrize("is_loose", [False, True])
def test_artist_comparison_analyzes_each_image_once(spark, table, tmp_path, is_loose):
    def detect(image):
        calls.add(1)
        return [
            ("person" if len(image) > 1 else "dog", 0.9, 0, 0, 1, len(image))
        ] * image.shape[1]

    def find_faces(crop):
        return [
            {"dominant_gender": "Woman", "dominant_emotion": "sad", "age": 30.9},
            {"dominant_emotion": "happy"},
        ]

    images = [
        ("a", "u", 1),
        ("a", "u", 1),
        ("b", "u", 1),
        ("c", "u", 2),
        ("d", "u", None),
        ("absent", "u", 3),
    ]
    links = [
        (1, 10, "artist"),
        (1, 10, "artist"),
        (2, 10, "artist"),
        (2, 11, "artist"),
        (1, 11, "donor"),
    ]
    links += [(3, 12, "artist"), (None, 12, "artist"), (1, 99, "artist")]
    catalog = Catalog(
        images=table("published_images", images),
        constituents=table(
            "constituents",
            [(artist_id, "Roe", None, None, 1) for artist_id in (10, 11, 12)],
        ),
        links=table(
            "objects_constituents", [(*link, order) for order, link in enumerate(links)]
        ),
    )
    write_catalog_csv(spark, catalog, str(tmp_path / "catalog"))
    files = {"a.jpg": ppm(2, 2), "b.jpg": b"made-up junk", "c.jpg": ppm(4, 1)}
    files |= {"d.jpg": ppm(1, 1), "stray.jpg": ppm(1, 1)}
    (download_dir := tmp_path / "downloads").mkdir()
    if is_loose:
        for name, content in files.items():
            (download_dir / name).write_bytes(content)
    else:
        DownloadFolder(spark, str(download_dir)).adopt(
            table("image_files", [(n, make_timestamp(0), c) for n, c in files.items()])
        )

    calls = FileCounter(tmp_path / "seen")
    folders = [str(tmp_path / name) for name in ("downloads", "catalog", "out")]
    expected = [
        (10, "Roe", 3, 1, 100 / 3, 2.0, 4, 50.0, 50.0, 30.0),
        (11, "Roe", 1, 0, 0.0, 4.0, 0, None, None, None),
    ]
    for _ in range(2):
        assert_rows(
            compare_downloaded_artists(
                spark, *folders, lambda: detect, lambda: find_faces
            ),
            expected,
        )
    assert calls.value == 3
    outputs = {
        name: spark.read.parquet(f"{folders[2]}/{name}")
        for name in ("pictures", "detections", "faces")
    }
    assert_rows(
        outputs["pictures"].select("uuid", "status"),
        zip("abcd", ("ok", "failed", "ok", "ok")),
    )
    assert_rows(
        outputs["detections"].groupBy("uuid").count(), [("a", 2), ("c", 4), ("d", 1)]
    )
    assert_rows(outputs["faces"].groupBy("uuid").count(), [("a", 4)])
