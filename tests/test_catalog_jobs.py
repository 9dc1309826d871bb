"""Tests for image selection, download, resume and reconciliation on a small synthetic catalog."""

import io
import os
from functools import partial
from urllib.error import HTTPError

import numpy as np
import pytest

from artloom.catalog import fetching, reconciliation
from artloom.catalog.artists import LINKS_PER_BUCKET, build_artist_credits
from artloom.catalog.download_folder import (
    HEADING_SEPARATOR,
    SESSION_HEADING,
    TEXT_LOG_FILENAME,
    DownloadFolder,
)
from artloom.catalog.download_log import read_lines
from artloom.catalog.fetching import FetchLimits, http_fetcher
from artloom.catalog.selection import Selection, plan_download
from artloom.catalog.tables import Catalog, read_catalog_csv, write_catalog_csv
from artloom.catalog.training import TrainingForm
from artloom.plans import catalog_jobs
from artloom.plans.download import download_collection, resume_session, run_session
from artloom.plans.training_set import build_training_set
from tests import brute_force
from tests.compare import assert_rows, collect_sorted_rows
from tests.inspection import FileCounter, settings
from tests.odd_tables import make_timestamp, ppm

SAMPLE_IMAGE = ppm(2, 2)


@pytest.fixture(scope="module")
def catalog(table) -> Catalog:
    images = [
        ("a", "h/a", 1),
        ("a", "h/a", 1),
        ("b", "h/b", 2),
        ("c", "h/c", 3),
        ("d", "h/d", 9),
        ("e", "h/e", None),
        ("f", None, 1),
    ]
    objects = [
        (1, 'Two, "quoted"\nlines', "n.d.", "Painting", None, "oil"),
        (2, "Sketch", "N/A", "Painting", "Drawing", "ink"),
        (3, "Plate", None, "Print", "Etching", None),
    ]
    constituents = [
        (10, "Roe, Ann", None, None, 1),
        (11, "Poe/Bo", "1800", "Dutch", 0),
        (12, "Idle, Roe", None, None, 1),
    ]
    links = [
        (1, 11, "artist", 1),
        (1, 10, "artist", 2),
        (2, 10, "artist", 3),
        (3, 10, "donor", 4),
        (9, 10, "artist", 5),
    ]
    return Catalog(
        table("published_images", images),
        table("art_objects", objects),
        table("constituents", constituents),
        table("objects_constituents", links),
    )


@pytest.fixture(scope="module")
def exports(spark, catalog, tmp_path_factory) -> str:
    export_dir = str(tmp_path_factory.mktemp("exports"))
    write_catalog_csv(spark, catalog, export_dir)
    return export_dir


@pytest.fixture
def server(tmp_path_factory):
    """Return a mock fetcher factory that counts requests in ``server.requests`` and can refuse or drop them."""
    request_counter = FileCounter(tmp_path_factory.mktemp("server") / "requests")

    def load_fetcher(body: bytes = SAMPLE_IMAGE, refused: str = "", dropped: str = ""):
        def fetch(url: str, timeout: float) -> tuple[int, bytes]:
            request_counter.add(1)
            if url[2] in dropped or timeout != 15:
                raise ConnectionError("reset")
            return (503, b"busy") if url[2] in refused else (200, body)

        return fetch

    load_fetcher.requests = request_counter
    return load_fetcher


@pytest.mark.parametrize(
    ("selection", "uuids"),
    [
        (Selection(), "abcde"),
        (Selection(["Painting"]), "ab"),
        (Selection(excluded_subclassifications=["Drawing"]), "ac"),
        (Selection(artists=["roe"]), "abd"),
        (Selection(["Painting"], ["Drawing"], ["roe", "poe"]), "a"),
    ],
)
def test_each_filter_is_optional(catalog, selection, uuids):
    assert_rows(
        plan_download(catalog, selection).select("uuid"), [(uuid,) for uuid in uuids]
    )


def test_placeholders_apply_to_missing_tables_but_not_null_values(catalog):
    def collect_orphan_rows(*tables) -> list[tuple]:
        return collect_sorted_rows(
            plan_download(Catalog(*tables)).filter("uuid = 'e'"),
            "artist",
            "title",
            "medium",
        )

    assert collect_orphan_rows(catalog.images) == [("Unknown", "Untitled", "Unknown")]
    assert collect_orphan_rows(catalog.images, catalog.objects) == [
        ("Unknown", None, None)
    ]
    with pytest.raises(ValueError, match="needs the catalog's objects"):
        plan_download(Catalog(catalog.images), Selection(["Print"]))


def test_download_credits_all_artists_and_logs_its_filters(
    spark, exports, server, tmp_path
):
    manifest = download_collection(
        spark, exports, str(tmp_path), Selection(["Painting"], (), ["ann"]), server
    )
    assert_rows(
        manifest,
        [
            (
                "a",
                "a.jpg",
                "Poe/Bo, Roe, Ann",
                'Two, "quoted"\nlines',
                "n.d.",
                "Painting",
                "oil",
            ),
            ("b", "b.jpg", "Roe, Ann", "Sketch", None, "Painting", "ink"),
        ],
    )
    ((heading,),) = collect_sorted_rows(
        DownloadFolder(spark, str(tmp_path)).log().filter("uuid IS NULL"), "log_line"
    )
    assert heading.splitlines()[1:] == [
        "Filtering by artists: ann",
        "Allowed classifications: Painting",
    ]


def test_sessions_upsert_images_append_to_log_and_overwrite_manifest(
    spark, catalog, server, tmp_path
):
    folder = DownloadFolder(spark, str(tmp_path))
    run_session(
        catalog,
        folder,
        Selection(),
        partial(server, b"old", refused="d", dropped="e"),
        FetchLimits(2),
    )
    run_session(
        catalog, folder, Selection(["Painting"]), partial(server, b"new", refused="b")
    )
    assert_rows(
        folder.files().select("path", "content"),
        [("a.jpg", b"new"), ("b.jpg", b"old"), ("c.jpg", b"old")],
    )
    assert_rows(folder.manifest().select("uuid"), [("a",)])
    assert_rows(
        folder.log().filter("status != 'SUCCESS'").select("session", "log_line"),
        [
            (1, "FAILURE (HTTP 503): d.jpg | URL: h/d/full/full/360/default.jpg"),
            (1, "ERROR: e.jpg | URL: h/e/full/full/360/default.jpg | Exception: reset"),
            (2, "FAILURE (HTTP 503): b.jpg | URL: h/b/full/full/360/default.jpg"),
        ],
    )

    run_session(catalog, folder, Selection(["Sculpture"]), server)
    assert (
        folder.manifest().count(),
        folder.files().count(),
        folder.log().count(),
    ) == (0, 3, 7 + 3)
    assert server.requests.value == 7


def test_worker_crash_does_not_lose_or_duplicate_images(spark, catalog, tmp_path):
    crash_marker = tmp_path / "died"

    def fetch(url: str, timeout: float) -> tuple[int, bytes]:
        if url.startswith("h/c") and not crash_marker.exists():
            crash_marker.touch()
            os._exit(1)
        return 200, SAMPLE_IMAGE

    folder = DownloadFolder(spark, str(tmp_path / "download"))
    run_session(
        catalog, folder, load_fetcher=lambda: fetch, limits=FetchLimits(concurrency=1)
    )
    assert crash_marker.exists()
    assert_rows(
        folder.history(),
        [(uuid, f"{uuid}.jpg", 1, "SUCCESS", True) for uuid in "abcde"],
    )
    assert folder.files().count() == 5


def test_credits_use_file_order_when_link_order_is_missing(spark, catalog, tmp_path):
    (tmp_path / "objects_constituents.csv").write_text(
        "roletype,constituentid,objectid\nartist,12,1\nartist,10,1\n"
    )
    links = read_catalog_csv(spark, str(tmp_path), ["links"]).links
    assert_rows(
        build_artist_credits(links, catalog.constituents),
        [(1, "Idle, Roe, Roe, Ann", 2)],
    )


def test_credit_order_is_preserved_across_buckets(table, catalog):
    names_by_id = {10: "Roe, Ann", 11: "Poe/Bo", 12: "Idle, Roe"}
    links = [
        (1, 10 + n * n % 7 % 3, "artist", n * LINKS_PER_BUCKET // 4)
        for n in range(-20, 20)
    ]
    credits = build_artist_credits(
        table("objects_constituents", links).repartition(3), catalog.constituents
    )
    assert_rows(credits, [(1, ", ".join(names_by_id[link[1]] for link in links), 40)])


def test_resume_fetches_only_corrupt_or_missing_files(
    spark, table, catalog, server, tmp_path
):
    folder = DownloadFolder(spark, str(tmp_path))
    # Simulate an interrupted download: one complete file, one truncated, one with null content and one unrelated.
    files = {
        "a.jpg": ppm(3, 3),
        "b.jpg": ppm(3, 3)[:-4],
        "c.jpg": None,
        "notes.txt": b"mine",
    }
    folder.adopt(
        table(
            "image_files",
            [(path, make_timestamp(0), content) for path, content in files.items()],
        )
    )

    first_report = resume_session(
        catalog, folder, load_fetcher=partial(server, refused="c", dropped="e")
    )
    file_states = ["complete", "broken", "broken", "missing", "missing"]
    assert_rows(
        first_report,
        zip("abcde", file_states, ["KEPT", "SUCCESS", "FAILURE", "SUCCESS", "ERROR"]),
    )
    assert_rows(
        folder.files().select("path", "content"),
        (files | {"b.jpg": SAMPLE_IMAGE, "d.jpg": SAMPLE_IMAGE}).items(),
    )

    second_report = resume_session(catalog, folder, load_fetcher=server)
    assert_rows(
        second_report.filter("status != 'KEPT'").select("uuid"), [("c",), ("e",)]
    )
    assert (server.requests.value, folder.manifest().count()) == (6, 5)


def test_http_fetcher_returns_error_status_and_rejects_file_urls(monkeypatch):
    def urlopen(url: str, timeout: float):
        if url.endswith("gone"):
            raise HTTPError(url, 410, "Gone", None, None)
        return type("Response", (io.BytesIO,), {"status": 200})(b"body")

    monkeypatch.setattr(fetching.request, "urlopen", urlopen)
    assert http_fetcher()("https://example.org/x", 15) == (200, b"body")
    assert http_fetcher()("https://example.org/gone", 15) == (410, None)
    with pytest.raises(ValueError):
        http_fetcher()("file:///some/file", 15)


def test_long_artist_list_is_split_without_losing_lines(spark):
    entries = spark.range(1000).selectExpr(
        "'Roe' AS preferreddisplayname",
        "id % 2 || '.jpg' AS filename",
        "id AS link_order",
    )
    list_parts = reconciliation.artist_lists(entries, lines_per_part=100)
    assert list_parts.count() == 10
    assert_rows(
        reconciliation.count_listed_files(list_parts),
        [("Roe_images.txt", f"{n}.jpg", 500) for n in (0, 1)],
    )


def test_search_requires_artist_flag_and_ranking_requires_credit(spark, exports):
    matches = catalog_jobs.search_catalog(spark, exports, ["", "IDLE", "poe"])
    assert_rows(
        matches.select("term", "constituentid", "works_count", "rank"),
        [("", 10, 3, 1), ("", 12, 0, 2), ("IDLE", 12, 0, 1)],
    )
    assert_rows(
        catalog_jobs.rank_catalog_artists(spark, exports),
        [(1, 10, "Roe, Ann", "?", 3), (2, 11, "Poe/Bo", "1800", 1)],
    )


def test_load_catalog_preserves_types_and_duplicate_rows(
    spark, catalog, exports, tmp_path
):
    loaded = catalog_jobs.load_catalog(spark, exports, str(tmp_path))
    assert_rows(loaded.images, collect_sorted_rows(catalog.images))
    assert_rows(loaded.links, collect_sorted_rows(catalog.links))
    assert_rows(
        loaded.objects, collect_sorted_rows(catalog.objects.replace("N/A", None))
    )


def test_training_set_contains_only_readable_images(spark, table, catalog, tmp_path):
    files = table(
        "image_files",
        [
            ("a.jpg", make_timestamp(0), SAMPLE_IMAGE),
            ("b.jpg", make_timestamp(0), b""),
            ("c.jpg", make_timestamp(0), SAMPLE_IMAGE),
        ],
    )
    report = build_training_set(
        files,
        catalog,
        ["Roe, Ann", "Poe/Bo"],
        str(tmp_path),
        TrainingForm(side=4, low=-1, high=1),
    )
    assert_rows(
        report.select("uuid", "artist", "status"),
        [("a", "Roe, Ann", "ok"), ("b", "Roe, Ann", "unreadable")],
    )
    ((pixels,),) = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "pictures" / "status=ok")), "pixels"
    )
    expected = (
        brute_force.resize_bilinear(brute_force.decode_image(SAMPLE_IMAGE), 4, 4)
        / 127.5
        - 1
    )
    assert np.allclose(np.frombuffer(pixels, "<f4"), expected.ravel(), atol=1e-6)


@pytest.mark.parametrize(
    "limits",
    [FetchLimits(), FetchLimits(2, unit_images=4)],
    ids=["default", "several waves"],
)
def test_interrupted_session_loses_only_unfinished_work_units(spark, tmp_path, limits):
    request_counter = FileCounter(tmp_path / "requests")
    folder = DownloadFolder(spark, str(tmp_path / "download"))
    images = spark.range(2000).selectExpr(
        "string(id) AS uuid", "'h/' || id AS iiifurl", "id AS depictstmsobjectid"
    )

    def load_fetcher(max_requests: int):
        def fetch(url: str, timeout: float) -> tuple[int, bytes]:
            if request_counter.value >= max_requests:
                raise KeyboardInterrupt
            request_counter.add(1)
            return 200, b"\xff\xd8 a made-up JPEG \xff\xd9"

        return fetch

    request_counter.add(0)
    with pytest.raises(Exception, match="KeyboardInterrupt"):
        run_session(
            Catalog(images),
            folder,
            load_fetcher=partial(load_fetcher, 1800),
            limits=limits,
        )
    assert (
        folder.log().filter("status = 'SUCCESS'").count()
        == folder.files().count()
        > 1700
    )
    resume_session(
        Catalog(images), folder, load_fetcher=partial(load_fetcher, 9999), limits=limits
    )
    assert (
        folder.files().count() == folder.manifest().count() == 2000
        and request_counter.value < 2100
    )


def test_text_log_sessions_are_numbered_across_input_splits(spark, tmp_path):
    # Synthetic log in which odd-numbered sessions list no classifications.
    lines = ["SUCCESS: early.jpg | URL: h"]
    expected = [(0, None, "early.jpg", "h", "SUCCESS", 200, None, True)]
    for session in range(1, 30):
        allowed = None if session % 2 else f"Kind {session}"
        lines += [
            "",
            "=" * 60,
            "New Download Session Started",
            "Filtering by artists: Roe",
        ]
        lines += [f"Allowed classifications: {allowed}"] if allowed else []
        lines += [
            "=" * 60,
            "FAILURE (HTTP 503): early.jpg | URL: h/1",
            "ERROR: b.jpg | URL: h/2 | Exception: a | b",
        ]
        expected.append(
            (session, allowed, "early.jpg", "h/1", "FAILURE", 503, None, True)
        )
        expected.append(
            (session, allowed, "b.jpg", "h/2", "ERROR", None, "a | b", False)
        )
    (tmp_path / "log.txt").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        assert_rows(
            catalog_jobs.load_download_log(
                spark, str(tmp_path / "log.txt"), str(tmp_path)
            ),
            expected,
        )


def test_text_log_is_appended_per_session_and_can_be_reloaded(spark, catalog, tmp_path):
    def fetch(url: str, timeout: float) -> tuple:
        if url.startswith("h/a"):
            raise OSError("made-up\r\n failure")
        return 200, SAMPLE_IMAGE

    folder = DownloadFolder(spark, str(tmp_path))
    log_path = tmp_path / TEXT_LOG_FILENAME
    log_path.write_text("a line from another tool\n")
    folder.fetch(
        plan_download(catalog, Selection()).filter("uuid = 'a'"),
        Selection(artists=["x", "y"]),
        lambda: fetch,
    )
    run_session(catalog, folder, Selection(["no such type"]), lambda: fetch)
    error_line = (
        "ERROR: a.jpg | URL: h/a/full/full/360/default.jpg | Exception: made-up failure"
    )
    interrupted_lines = [
        HEADING_SEPARATOR,
        SESSION_HEADING,
        "Filtering by artists: x, y",
        HEADING_SEPARATOR,
        error_line,
    ]
    assert (previous_text := log_path.read_text()) == "\n".join(
        ["a line from another tool", *interrupted_lines, ""]
    )

    run_session(catalog, folder, load_fetcher=lambda: fetch)
    lines = log_path.read_text().splitlines()
    attempts = folder.log().filter("session = 3 AND uuid IS NOT NULL").count()
    assert log_path.read_text().startswith(previous_text) and len(lines) == 9 + attempts
    positions = [
        (0, 0),
        (1, 1),
        (1, 2),
        (1, 3),
        (1, 4),
        (1, 0),
        (2, 1),
        (2, 2),
        (2, 3),
        *[(2, 0)] * attempts,
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 256}):
        expected = [
            (line_no, *pos, line)
            for line_no, (pos, line) in enumerate(zip(positions, lines), start=1)
        ]
        assert_rows(read_lines(spark, str(log_path)), expected)
    loaded = catalog_jobs.load_download_log(
        spark, str(log_path), str(tmp_path / "loaded")
    )
    assert_rows(loaded.groupBy("session_no").count(), [(1, 1), (2, attempts)])
