"""Tests for input scan counts and edge-case row handling in the download jobs."""

import pyarrow.parquet as pq
import pytest

from artloom.catalog.download_folder import SESSION_HEADING
from artloom.catalog.download_log import ALLOWED_LABEL, read_attempts
from artloom.catalog.fetching import FetchLimits, fetch_urls
from artloom.catalog.selection import Selection
from artloom.plans.download import download_from_files
from artloom.sources.tables import split_by_files, write_table
from tests.compare import assert_rows
from tests.inspection import get_plan, settings, stages_of


def test_log_is_read_and_parsed_once(spark, tmp_path):
    # The synthetic log is so repetitive that only a scan of the raw text reads as many bytes as the file size.
    log_path, url = tmp_path / "log.txt", "h/" * 100
    log_path.write_text(
        "\n".join([SESSION_HEADING, *[f"SUCCESS: a.jpg | URL: {url}"] * 2000])
    )
    with stages_of(spark) as stages:
        attempts = read_attempts(spark, str(log_path))
        assert_rows(
            attempts, [(1, None, "a.jpg", url, "SUCCESS", 200, None, True)] * 2000
        )
    assert sum(stage.inputBytes() >= log_path.stat().st_size for stage in stages) == 1
    assert "regexp" not in get_plan(attempts)


@pytest.mark.parametrize("split_bytes", [40, 1 << 20])
def test_handles_malformed_lines_and_part_files_without_heading(
    spark, tmp_path, split_bytes
):
    # Synthetic log in four part files, with duplicate, malformed and misplaced lines.
    parts = [
        [
            f"{ALLOWED_LABEL}Early",
            "FAILURE:  | URL: ",
            SESSION_HEADING,
            "ERROR: a | URL: h",
            "SUCCESS: cut off",
        ],
        [],
        [
            "ERROR: a | URL: h",
            f"{ALLOWED_LABEL}Print",
            f"{ALLOWED_LABEL}Drawing",
            "",
            "SUCCESS: | URL: h",
        ],
        [
            "FAILURE (HTTP 99999999999): b | URL: h | URL: i",
            *(SESSION_HEADING, SESSION_HEADING, ALLOWED_LABEL),
            "SUCCESS (HTTP 204): b | URL: h | Exception: ignored",
            "ERROR: c | Exception: d | URL: h | Exception: e | Exception: f",
            SESSION_HEADING,
        ],
    ]
    for part_idx, lines in enumerate(parts):
        (tmp_path / f"part-{part_idx}.txt").write_text("\r\n".join(lines))
    expected = [
        (0, "Early", "", "", "FAILURE", None, None, False),
        *[(1, "Print", "a", "h", "ERROR", None, "", False)] * 2,
        (1, "Print", "b", "h | URL: i", "FAILURE", None, None, True),
        (3, "", "b", "h", "SUCCESS", 200, None, True),
        (3, "", "c | Exception: d", "h", "ERROR", None, "e | Exception: f", False),
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert_rows(read_attempts(spark, str(tmp_path)), expected)
        assert_rows(read_attempts(spark, str(tmp_path / "part-1.txt")), [])


def echo():
    return lambda url, timeout: (200, url.encode())


def test_requests_are_written_and_read_once_in_bounded_work_units(spark, tmp_path):
    # The first of twelve partitions holds nearly all requests, so the written file sizes are heavily skewed.
    ids = spark.range(24_000, numPartitions=12).filter("id < 2000 OR id % 1000 = 0")
    requests = ids.selectExpr("id || '.jpg' AS filename", "'h/' || id AS url")
    limits = FetchLimits(1, unit_images=10)
    with stages_of(spark) as stages:
        fetch_urls(requests, str(tmp_path), echo, limits)
    expected = [
        (f"{n}.jpg", f"h/{n}".encode())
        for n in (*range(2000), *range(2000, 24_000, 1000))
    ]
    assert_rows(
        spark.read.parquet(str(tmp_path)).select("filename", "content"), expected
    )
    assert (
        max(pq.read_metadata(path).num_rows for path in tmp_path.glob("unit-*"))
        < 3 * limits.unit_images
    )
    assert sum(stage.inputRecords() for stage in stages) == 24_000 + len(expected)
    assert sum(stage.outputRecords() for stage in stages) == len(expected)
    assert sum(stage.shuffleWriteRecords() for stage in stages) == len(expected)


@pytest.mark.parametrize(
    "copies", [0, 1, 50], ids=["no request", "one wave", "several waves"]
)
def test_null_and_duplicate_requests_each_produce_a_result(table, tmp_path, copies):
    rows = [
        ("a.jpg", "h/a", "SUCCESS"),
        (None, "h/b", "SUCCESS"),
        ("c.jpg", None, "ERROR"),
    ] * copies
    requests = table("filename string, url string", [row[:2] for row in rows])
    fetch_urls(requests, str(tmp_path), echo, FetchLimits(1, unit_images=1))
    actual = [
        (row["filename"], row["url"], row["status"])
        for row in pq.read_table(tmp_path).to_pylist()
    ]
    assert sorted(actual, key=str) == sorted(rows, key=str)


def test_split_by_files_balances_skewed_files_with_special_characters_in_path(
    spark, tmp_path
):
    df = write_table(
        spark.range(404, numPartitions=4),
        str(tmp_path / "50% é+a%20b"),
        "rows",
        file_rows=100,
    )
    assert [split.count() for split in split_by_files(df, 2)] == [202, 202]
    assert len(split_by_files(df, 20)) == 8


def download_sample_catalog(spark, folder, links: list[str]):
    """Download a synthetic catalog with duplicates and nulls, using the given links, and return its manifest."""
    constituents_header = (
        "constituentid,preferreddisplayname,displaydate,nationality,artistofngaobject"
    )
    exports = {
        "images": [
            "uuid,iiifurl,depictstmsobjectid",
            "a,h/a,1",
            "a,h/a,1",
            "b,h/b,2",
            "c,h/c,3",
            "d,h/d,NA",
        ],
        "constituents": [
            constituents_header,
            "10,Roe,,,1",
            "11,Poe,,,1",
            "12,None,,,1",
            "NA,Roe,,,1",
        ],
        "links": links,
    }
    for table_name, lines in exports.items():
        (folder / f"{table_name}.csv").write_text("\n".join(lines))
    paths = {table_name: str(folder / f"{table_name}.csv") for table_name in exports}
    options = {"selection": Selection(artists=["roe"]), "load_fetcher": echo}
    return download_from_files(
        spark, str(folder / "download"), **paths, **options
    ).select("uuid", "artist")


def test_artist_filter_parses_links_once(spark, tmp_path):
    links = ["objectid,constituentid,roletype,link_order", "1,10,artist,0"]
    with stages_of(spark) as stages:
        manifest = download_sample_catalog(
            spark, tmp_path, links + [f"2,10,donor,{n}" for n in range(1, 20_000)]
        )
    assert_rows(manifest, [("a", "Roe")])
    assert sum(stage.inputRecords() >= 20_000 for stage in stages) == 1


EDGE_CASE_LINKS = [
    *(
        "1,11,artist",
        "1,10,artist",
        "1,10,artist",
        "1,12,artist",
        "1,NA,artist",
        "1,99,artist",
    ),
    *("2,11,artist", "2,10,", "3,,artist", "N/A,10,artist"),
]


@pytest.mark.parametrize(
    ("links", "expected"),
    [(EDGE_CASE_LINKS, [("a", "Poe, Roe, Roe")]), ([], [])],
    ids=["odd", "none"],
)
def test_links_preserve_duplicates_and_file_order_and_skip_null_join_keys(
    spark, tmp_path, links, expected
):
    assert_rows(
        download_sample_catalog(
            spark, tmp_path, ["objectid,constituentid,roletype", *links]
        ),
        expected,
    )
