"""Tests for CSV and HTML I/O, stored tables and scratch storage."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stayvalue import Warehouse
from stayvalue.schemas import RATES
from stayvalue.sources.csv import load_csv, scan_csv, write_csv
from stayvalue.sources.folders import materialize, release, new_scratch_path
from stayvalue.sources.html import html_row, write_html_table
from stayvalue.sources.published import store
from stayvalue.sources.stored import UpsertTable, AppendTable
from tests.compare import assert_same_rows, read_text_output
from tests.rows import create_df, make_rate

EDGE_CASE_TEXTS = [
    "02110",
    "NA",
    " padded ",
    '"',
    'a "b", c',
    "back\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "end\r",
    "#1",
    "湖é",
    None,
]


def create_key_size_df(spark, *rows):
    return create_df(spark, "key string, size int", rows)


def test_csv_round_trip_is_lossless_and_readable_by_stdlib(spark, output):
    rates_df = create_df(
        spark,
        RATES,
        [
            make_rate(search_code=text, name=text, total=0.1 + 0.2)
            for text in EDGE_CASE_TEXTS
        ],
    )
    folder = write_csv(rates_df.coalesce(1), output)
    assert_same_rows(scan_csv(spark, output, RATES), rates_df)

    with next(Path(folder).glob("part-*")).open(newline="", encoding="utf-8") as file:
        assert [record["name"] for record in csv.DictReader(file)] == [
            text or "" for text in EDGE_CASE_TEXTS
        ]


def test_reads_csv_written_by_stdlib(spark, tmp_path):
    with (tmp_path / "excluded_hotels.csv").open(
        "w", newline="", encoding="utf-8"
    ) as file:
        csv.writer(file).writerows([["name"], ['The "Quay", Inn'], ["007"]])
    assert_same_rows(
        Warehouse(spark, tmp_path).excluded_hotels, [('The "Quay", Inn',), ("007",)]
    )


def test_scan_csv_accepts_integers_with_decimal_point(spark, tmp_path):
    (tmp_path / "points.csv").write_text("key,size\na,35000.0\nb,\nc,7\n")
    expected_df = create_key_size_df(spark, ("a", 35_000), ("b", None), ("c", 7))
    actual_df = scan_csv(spark, tmp_path / "points.csv", expected_df.schema)
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, expected_df)


def test_malformed_rows_fail_scan_csv_and_are_quarantined_by_load_csv(
    spark, tmp_path, output, caplog
):
    schema = create_df(spark, "night date, beds int, total double", []).schema
    # Each of these rows is intentionally malformed.
    malformed_lines = [
        "5/1/2021,1,9.5",
        '2021-05-01,1,"1,200.00"',
        "2021-05-01,2.5,9.5",
        "2021-05-01,1",
    ]
    (tmp_path / "in").mkdir()
    for i, line in enumerate(malformed_lines):
        (tmp_path / f"in/{i}.csv").write_text(f"night,beds,total\n,2.0,{i}\n{line}\n")
        with pytest.raises(Exception, match="MALFORMED|not whole"):
            scan_csv(spark, tmp_path / f"in/{i}.csv", schema).collect()
    assert_same_rows(
        load_csv(spark, tmp_path / "in", schema, output),
        [(None, 2, float(n)) for n in range(4)],
    )
    expected = [(None if "2.5" in line else line,) for line in malformed_lines]
    assert_same_rows(
        spark.read.parquet(output).selectExpr("btrim(raw_row, '\n')"), expected
    )
    assert "set 4 unreadable rows" in caplog.text


def test_scan_csv_rejects_swapped_columns(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("size,key\n1,2\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        scan_csv(
            spark, tmp_path / "swapped.csv", create_key_size_df(spark).schema
        ).collect()


def test_html_part_files_concatenate_into_one_sorted_table(spark, output):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = create_df(
        session,
        "name string, value double",
        [(f"<{n}>" if n else None, n * 100.5) for n in range(50)],
    )
    html_df = df.select("value", html_row(df.schema).alias("html"))
    folder = write_html_table(html_df, output, ["A & B", "Value"], [F.desc("value")])

    body = [
        f"<tr><td>{f'&lt;{n}&gt;' if n else ''}</td><td>{n * 100.5:.2f}</td></tr>"
        for n in reversed(range(50))
    ]
    header = [
        "<table>",
        "<thead><tr><th>A &amp; B</th><th>Value</th></tr></thead>",
        "<tbody>",
    ]
    assert len(list(Path(folder).glob("part-*"))) > 1
    assert read_text_output(folder).splitlines() == [
        *header,
        *body,
        "</tbody>",
        "</table>",
    ]


def test_table_overwrite_preserves_unrelated_files(spark, output):
    original_df = store(create_key_size_df(spark, ("a", 1)), output)
    Path(output, "_notes.txt").write_text("keep me")
    store(original_df.withColumn("size", F.col("size") + 1), output)
    assert_same_rows(spark.read.parquet(output), [("a", 2)])
    assert Path(output, "_notes.txt").read_text() == "keep me"


def test_append_is_atomic_and_idempotent(spark, output):
    table = AppendTable(spark, output)
    table.append(create_key_size_df(spark, ("a", 1)), "first")
    failing_df = spark.range(2).selectExpr(
        "'b' AS key", "IF(id = 1, raise_error('executor lost'), 2) AS size"
    )
    with pytest.raises(PySparkException):
        table.append(failing_df, "second")
    assert_same_rows(table.read(), [("a", 1)])

    for _ in range(2):
        table.append(create_key_size_df(spark, ("b", 2)), "second")
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


def test_reading_missing_table_raises(spark, output):
    with pytest.raises(FileNotFoundError):
        AppendTable(spark, output).read()


def test_append_rejects_path_traversal_in_label(spark, output):
    with pytest.raises(ValueError, match="label"):
        AppendTable(spark, output).append(create_key_size_df(spark), "../elsewhere")


@pytest.mark.parametrize("max_commits", [2, 3, 32])
def test_upsert_replaces_and_deletes_all_rows_for_key(spark, tmp_path, max_commits):
    table = UpsertTable(spark, tmp_path / "odd [name]", ["key"], max_commits)
    table.replace(
        create_key_size_df(
            spark, ("a", 1), ("a", 2), ("b", 3), ("c", 4), ("c", 4), (None, 5)
        )
    )
    table.upsert(
        create_key_size_df(spark, ("a", 6), ("d", 7)),
        clear=create_key_size_df(spark, ("a", 0), ("b", 0)),
    )
    assert_same_rows(table.read(), [("a", 6), ("c", 4), ("c", 4), ("d", 7), (None, 5)])

    table.upsert(
        create_key_size_df(spark, ("b", 8)), clear=create_key_size_df(spark, ("d", 0))
    )
    table.upsert(create_key_size_df(spark, ("a", 9)))
    assert_same_rows(table.read(), [("a", 9), ("b", 8), ("c", 4), ("c", 4), (None, 5)])
    assert len(table.current()) <= max_commits


def test_partial_compaction_preserves_tombstones(spark, output):
    table = UpsertTable(spark, output, ["id"], max_commits=3)
    table.replace(spark.range(50_000))
    for i in range(4):
        table.upsert(spark.range(0), clear=spark.range(i, i + 1))
    assert table.current()[0].endswith("00000001-full")
    assert_same_rows(table.read().filter("id < 6"), [(4,), (5,)])


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert_same_rows(materialized_df, [(0,), (1,), (2,)])


def test_release_deletes_files_only_for_original_materialized_df(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    folder = Path(materialized_df.inputFiles()[0].removeprefix("file://")).parent
    release(materialized_df.select("id"), spark.read.parquet(str(folder)))
    assert folder.exists()
    release(materialized_df)
    assert not folder.exists()


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="all executors share"):
        new_scratch_path(SimpleNamespace(sparkContext=sc, conf={}), "numbers")
