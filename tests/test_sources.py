"""Tests for file and table I/O: round trips and rejection of invalid input."""

import csv
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from artloom.paintings.detection import run_detector
from artloom.sources.csv_files import read_csv, write_csv
from artloom.sources.csv_records import split_records
from artloom.sources.paths import arrow_path, write_bytes
from artloom.sources.scratch import new_scratch_path, get_scratch_root
from artloom.sources.tables import (
    read_table,
    ensure_parallelism,
    write_if_missing,
    write_table,
)
from artloom.sources.text_files import append_part_files
from tests.compare import assert_rows, get_data_folder, collect_sorted_rows
from tests.inspection import settings
from tests.odd_tables import EDGE_CASE_TEXTS


def test_csv_round_trips_arbitrary_text(spark, table, tmp_path):
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices("a,\"\\ \n\r\t#'é", k=rng.randint(0, 6)))
        for _ in range(2000)
    ]
    rows = [(text, number, rng.choice(texts)) for number, text in enumerate(texts)]
    schema = "first string, number bigint, last string"
    assert_rows(
        read_csv(spark, write_csv(table(schema, rows), str(tmp_path), "t"), schema),
        rows,
    )


def test_csv_resolves_columns_by_name_and_applies_null_values_to_all_types(
    spark, tmp_path
):
    (tmp_path / "t.csv").write_bytes(
        b'date,extra,id\r\nn.d.,x,1\r\nN/A,y,NA\r\n"",z,\r\n'
    )
    df = read_csv(
        spark, str(tmp_path / "t.csv"), "id bigint, date string", ["", "NA", "N/A"]
    )
    assert_rows(df, [(1, "n.d."), (None, None), (None, None)])


def test_csv_missing_required_column_is_rejected(spark, tmp_path):
    (tmp_path / "t.csv").write_text("id,name\n1,x\n")
    with pytest.raises(ValueError, match="lacks the column.* title"):
        read_csv(spark, str(tmp_path / "t.csv"), "id bigint, title string")


@pytest.mark.parametrize(
    ("other_file", "complaint"),
    [
        ("name,id\n1,2\n", "does not conform"),
        ("id,name\nx,y\n", "CAST_INVALID_INPUT"),
        ("id,name\n1,a,b\n", "MALFORMED"),
    ],
)
def test_csv_raises_on_schema_mismatch_or_malformed_record(
    spark, tmp_path, other_file, complaint
):
    (tmp_path / "a.csv").write_text("id,name\n1,2\n")
    (tmp_path / "b.csv").write_text(other_file)
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, str(tmp_path), "id bigint, name string").collect()


@pytest.mark.parametrize("split_bytes", [1, 1 << 30])
def test_generated_order_column_follows_file_and_line_order_for_any_partitioning(
    spark, tmp_path, split_bytes
):
    for part, names in enumerate(["a", "bcdefgh", "ijk"]):
        (tmp_path / f"part-{part}.csv").write_text("\n".join(["name", *names]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        df = read_csv(spark, str(tmp_path), "id bigint, name string", order_column="id")
        assert_rows(df, enumerate("abcdefghijk"))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_csv_split_read_matches_sequential_read(
    spark, tmp_path, monkeypatch, line_end
):
    rng, path = random.Random(1), tmp_path / "t.csv"
    texts = [
        "".join(rng.choices("ab,\"\\ \n\n\t#'é", k=rng.randint(0, 12)))
        for _ in range(1500)
    ]
    texts += [
        *filter(None, EDGE_CASE_TEXTS),
        "a field longer than several splits,\n" * 400,
        '"\n1,2,3\n"',
    ]
    with path.open("w", newline="") as file:
        rows = [(text, number, rng.choice(texts)) for number, text in enumerate(texts)]
        csv.writer(file, lineterminator=line_end).writerows(
            [("first", "number", "last"), *rows[:9], (), *rows[9:]]
        )

    def read_input():
        return read_csv(
            spark,
            str(path),
            "first string, number int, last string, place bigint",
            order_column="place",
        )

    sequential_rows = collect_sorted_rows(read_input())
    monkeypatch.setattr("artloom.sources.csv_files.SMALLEST_SPLIT_BYTES", 0)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
        assert collect_sorted_rows(read_input()) == sequential_rows and all(
            number == position for _, number, _, position in sequential_rows
        )
        records_df = split_records(spark, str(path), ["first", "number", "last"])
        assert records_df.count() == len(sequential_rows) == len(rows)
        assert records_df.select(F.spark_partition_id()).distinct().count() >= 8


@pytest.mark.parametrize(
    "content",
    [
        'id,name\n1,5" disk\n2,b\n3,8" disk\n',
        'id,name\n5" a,"two\nlines"\n2,b',
        "id,name\r1,a\r2,b\r",
        "id,name\n1,a\r\n2,b\n",
        '\ufeffid,name\n1,"a\uffffb"\n',
        '\nid,name\n1,"never closed\n2,b\n',
    ],
)
def test_irregular_csv_split_read_matches_sequential_read(spark, tmp_path, content):
    # Synthetic corruption: stray quotes, unusual and mixed line endings, a Unicode noncharacter, an unclosed quote.
    (tmp_path / "t.csv").write_bytes(content.encode())
    sequential_rows = collect_sorted_rows(
        read_csv(spark, str(tmp_path), "id string, name string")
    )
    assert (
        sequential_rows
        and collect_sorted_rows(
            read_csv(spark, str(tmp_path), "id string, name string", split=True)
        )
        == sequential_rows
    )


@pytest.mark.parametrize("split_bytes", [23, 1 << 20])
def test_split_csv_files_can_share_a_task_and_span_arrow_batches(
    spark, tmp_path, split_bytes
):
    rng, rows = random.Random(2), []
    for part in range(3):
        part_rows = [
            (len(rows) + n, "x" + "".join(rng.choices('a,"\n', k=rng.randrange(9))))
            for n in range(12)
        ]
        with (tmp_path / f"part-{part}.csv").open("w", newline="") as file:
            csv.writer(file, lineterminator="\n").writerows(
                [("id", "name"), *part_rows]
            )
        rows += part_rows
    conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": 0,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
    }
    with settings(spark, conf):
        records = (
            split_records(spark, str(tmp_path), ["id", "name"])
            .orderBy("file", "number")
            .collect()
        )
    assert [
        (int(row_id), name) for row_id, name in csv.reader(row.value for row in records)
    ] == rows


def test_unclosed_quote_falls_back_to_sequential_reader(spark, tmp_path):
    # Synthetic corruption: the file is truncated inside a quoted field.
    (tmp_path / "t.csv").write_text('id,name\n1,"cut\noff')
    assert split_records(spark, str(tmp_path), ["id", "name"]) is None


def test_interrupted_append_resumes_without_duplicates(spark, tmp_path):
    spark.range(0, 30, numPartitions=3).selectExpr("string(id)").write.text(
        str(tmp_path / "parts")
    )
    expected = "earlier\n" + "".join(f"{number}\n" for number in range(30))
    for written_length in (len("earlier\n"), 40, len(expected)):
        (tmp_path / "log.txt").write_text(expected[:written_length])
        append_part_files(spark, str(tmp_path / "parts"), str(tmp_path / "log.txt"))
        assert (tmp_path / "log.txt").read_text() == expected
    write_bytes(spark, str(tmp_path / "checked.txt"), b"earlier\n")
    with pytest.raises(FileExistsError, match="checked.txt.crc"):
        append_part_files(spark, str(tmp_path / "parts"), str(tmp_path / "checked.txt"))


def test_write_if_missing_reuses_only_complete_tables(spark, tmp_path):
    with pytest.raises(Exception, match="stopped"):
        write_if_missing(
            spark.range(1).selectExpr("bigint(raise_error('stopped')) AS id"),
            str(tmp_path),
            "t",
        )
    assert_rows(write_if_missing(spark.range(1), str(tmp_path), "t"), [(0,)])
    assert_rows(write_if_missing(spark.range(5), str(tmp_path), "t"), [(0,)])
    assert write_table(spark.range(5), str(tmp_path), "t", replace=True).count() == 5


def test_overwrite_is_opt_in_and_never_replaces_unmanaged_files(spark, tmp_path):
    write_table(spark.range(1), str(tmp_path), "t")
    with pytest.raises(Exception, match="already exists"):
        write_table(spark.range(1), str(tmp_path), "t")

    (tmp_path / "pictures").mkdir()
    unmanaged_files = [tmp_path / "pictures" / "mine.jpg", tmp_path / "manifest.csv"]
    for path in unmanaged_files:
        path.write_text("mine")
    with pytest.raises(FileExistsError):
        write_if_missing(spark.range(1), str(tmp_path), "pictures")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path), "manifest", replace=True)
    assert [path.read_text() for path in unmanaged_files] == ["mine", "mine"]


def test_ensure_parallelism_repartitions_only_small_scans(spark):
    small_df = read_table(spark, get_data_folder("sf0.001"), "paintings")
    large_df = spark.range(0, 100, numPartitions=50)
    assert (
        ensure_parallelism(small_df, "image_id").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert ensure_parallelism(large_df, "id") is large_df


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "x")


def test_scratch_root_falls_back_to_warehouse_dir(spark, tmp_path):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    conf = {"spark.sql.warehouse.dir": str(tmp_path)}
    session = SimpleNamespace(
        conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert get_scratch_root(session).startswith(f"{tmp_path}/")


def test_scratch_root_rejects_default_warehouse_on_cluster():
    context = SimpleNamespace(
        getCheckpointDir=lambda: None, setCheckpointDir=None, master="yarn"
    )
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/home/user/spark-warehouse"},
        sparkContext=context,
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(session)


def test_arrow_path_rejects_unsupported_filesystem():
    with pytest.raises(ValueError, match="through PyArrow"):
        arrow_path("madeup://bucket/folder")
