"""Loader edge cases on small files written by the tests (made-up rows for the test)."""

from __future__ import annotations

import datetime
import gzip
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from cartload.functions import casts
from cartload.operators.limits import first_rows
from cartload.plans import jobs
from cartload.sinks import tables as sinks
from cartload.sources import csv as csvsrc


def _write(path, text, compress=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = text.encode("utf-8")
    with (gzip.open(path, "wb") if compress else open(path, "wb")) as fh:
        fh.write(data)
    return path


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_quirks_bind_by_name_and_normalise(spark, folder):
    # Made-up rows: quoting, doubled quotes, blank line, short row, NA tokens, '1.0' integers.
    _write(f"{folder}/a/f1.csv", 'id,name,score\r\n1,"a ""q"", b",2.5\r\n\r\n2,NA,\r\n3.0,"N/A"\r\n')
    _write(f"{folder}/a/f2.csv", 'score,id,name\n7,4,x\n', compress=False)
    df = csvsrc.read_csv_typed(spark, f"{folder}/a", {"id": "bigint", "score": "double", "missing": "bigint"})
    rows = sorted(tuple(r) for r in df.select("id", "name", "score").collect())
    assert rows == [(1, 'a "q", b', 2.5), (2, None, None), (3, None, None), (4, "x", 7.0)]


@pytest.mark.parametrize("path", ["x.json", "x.CSV", "", "x.parquet "])
def test_unsupported_paths_fail_before_the_target(spark, path):
    t = sinks.Target("untouched_target")
    sinks.load_table(spark.createDataFrame([(1,)], "v bigint"), t)
    with pytest.raises(ValueError):
        jobs.load_file(spark, path, t)
    assert [r[0] for r in sinks.read_table(spark, t).collect()] == [1]


def test_exact_integer_casts(spark):
    df = spark.createDataFrame([("1",), ("1.0",), ("9007199254740993",), (None,)], "v string")
    got = [r[0] for r in casts.cast_columns(df, {"v": "bigint", "absent": "double"}).collect()]
    assert got == [1, 1, 9007199254740993, None]
    for bad in ("1.5", "abc"):
        with pytest.raises(Exception):
            casts.cast_columns(spark.createDataFrame([(bad,)], "v string"), {"v": "bigint"}).collect()


def test_timestamps_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2021-03-14 02:30:00",), ("2024-01-01 00:00:00.123456",)], "t string")
        got = [r[0] for r in casts.parse_timestamps(df, ["t"]).collect()]
        assert got == [datetime.datetime(2021, 3, 14, 2, 30), datetime.datetime(2024, 1, 1, 0, 0, 0, 123456)]
        with pytest.raises(Exception):
            casts.parse_timestamps(spark.createDataFrame([("2024-02-30 25:61:00",)], "t string"), ["t"]).collect()
        with pytest.raises(ValueError):
            casts.parse_timestamps(df, ["missing"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_ordinal_does_not_depend_on_split_size(spark, folder):
    lines = "\n".join(["k,v"] + [f"{i},{i * 7}" for i in range(5000)]) + "\n"
    _write(f"{folder}/o/big.csv", lines)
    _write(f"{folder}/o/small.csv.gz", "k,v\n0,0\n1,7\n", compress=True)
    results = []
    for split in ("4096", "134217728"):
        old = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            lines_df = csvsrc.read_csv_lines(spark, f"{folder}/o")
            df = csvsrc.type_rows(lines_df, {"k": "bigint"}, keep=["_file", "_file_index", "_scan_index"])
            results.append(sorted(tuple(r) for r in df.select("_file", "_file_index", "_scan_index", "k").collect()))
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert results[0] == results[1]
    assert all(r[1] == r[3] for r in results[0])
    first = first_rows(spark.createDataFrame([(r[2], r[3]) for r in results[0]], "index long, k long"), 3)
    assert [r["index"] for r in first.collect()] == [0, 1, 2]


def test_catalog_replace_and_append(spark):
    t = sinks.Target("Mixed Case Target")
    other = sinks.Target("mixed case target")
    sinks.load_table(spark.createDataFrame([(1, "a")], "x bigint, y string"), t)
    sinks.load_table(spark.createDataFrame([(2.0,)], "z double"), other)
    sinks.replace_table(spark.createDataFrame([], "k bigint, name string, extra double"), t)
    sinks.replace_table(spark.createDataFrame([], "k bigint, name string, extra double"), t)
    sinks.append_table(spark.createDataFrame([("n", 5)], "name string, k bigint"), t)
    sinks.append_table(spark.createDataFrame([("n", 5)], "name string, k bigint"), t)
    back = sinks.read_table(spark, t)
    assert back.columns == ["k", "name", "extra"]
    assert sorted(tuple(r) for r in back.collect()) == [(5, "n", None), (5, "n", None)]
    assert [tuple(r) for r in sinks.read_table(spark, other).collect()] == [(2.0,)]


def test_failed_load_leaves_target(spark):
    t = sinks.Target("kept_on_failure")
    sinks.load_table(spark.createDataFrame([(1,)], "v bigint"), t)
    bad = casts.cast_columns(spark.createDataFrame([("x",)], "v string"), {"v": "bigint"})
    with pytest.raises(Exception):
        sinks.load_table(bad, t)
    assert [r[0] for r in sinks.read_table(spark, t).collect()] == [1]


def test_jdbc_replace_and_append(spark):
    t = sinks.Target(
        "ZONES",
        url="jdbc:derby:memory:cartload_tests;create=true",
        properties={"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"},
        max_connections=2,
    )
    sinks.load_table(spark.createDataFrame([(1, "x")], "a bigint, b string"), t)
    sinks.replace_table(spark.createDataFrame([], "LocationID bigint, Zone string, Borough string"), t)
    sinks.append_table(spark.createDataFrame([(1, "Z", "B")], "LocationID bigint, Zone string, Borough string"), t, batch_size=2)
    sinks.append_table(spark.createDataFrame([("Z2", 2)], "Zone string, LocationID bigint"), t, batch_size=2)
    rows = sorted(tuple(r) for r in sinks.read_table(spark, t).collect())
    assert rows == [(1, "Z", "B"), (2, "Z2", None)]


def test_folder_listing_keeps_hidden_empty_and_subfolders(spark, folder):
    from cartload.sources.files import list_text_files, scan_text_folder

    # Made-up drop folder: a hidden file with bytes, an empty marker, a sub-folder,
    # a byte-order mark with CRLF, bytes that are not UTF-8, and the skipped script.
    d = f"{folder}/drop/batch_1"
    os.makedirs(f"{d}/archive")
    _write(f"{d}/_notes.txt", "hidden but kept")
    _write(f"{d}/.keep", "")
    _write(f"{d}/a.txt", "﻿line one\r\nline two")
    with open(f"{d}/bad.txt", "wb") as fh:
        fh.write(b"ok \xff\xfe end")
    _write(f"{d}/list_files.py", "print('skip me')")
    quarantine = f"{folder}/quarantine"
    got = {(r["name"], r["is_dir"], r["content"], r["utf8_ok"]) for r in list_text_files(spark, [d], quarantine=quarantine).collect()}
    assert got == {
        ("_notes.txt", False, "hidden but kept", True),
        (".keep", False, "", True),
        ("archive", True, None, None),
        ("a.txt", False, "﻿line one\r\nline two", True),
        ("bad.txt", False, None, False),
    }
    assert [r["name"] for r in spark.read.parquet(quarantine).collect()] == ["bad.txt"]
    assert scan_text_folder(spark, [d]).count() == 0
    os.remove(f"{d}/bad.txt")
    assert {r["name"] for r in scan_text_folder(spark, [d]).collect()} == {"a.txt"}


def test_text_folders_are_taken_in_once(spark, folder):
    from cartload.streaming.loads import add_text_files

    # Made-up drops: a folder of hidden and empty files only, and one that grows.
    paths = [f"{folder}/{p}" for p in ("in", "out", "quarantine", "checkpoint")]
    os.makedirs(f"{paths[0]}/a/hidden")
    _write(f"{paths[0]}/a/hidden/.keep", "")
    _write(f"{paths[0]}/a/hidden/_note", "n")
    _write(f"{paths[0]}/top.txt", "t")
    assert add_text_files(spark, *paths) == 3
    assert add_text_files(spark, *paths) == 0
    with open(f"{paths[0]}/a/bad.txt", "wb") as fh:
        fh.write(b"\xff")
    spark.createDataFrame([("a", "bad.txt", "half", True)], "dir_path string, name string, content string, utf8_ok boolean").write.parquet(
        f"{paths[1]}/batch_id=1", mode="overwrite"
    )  # left by a run that stopped
    assert add_text_files(spark, *paths) == 1
    got = {tuple(r)[:4] for r in spark.read.parquet(paths[1]).collect()}
    assert got == {("a/hidden", ".keep", "", True), ("a/hidden", "_note", "n", True), ("", "top.txt", "t", True), ("a", "bad.txt", None, False)}
    assert [r["name"] for r in spark.read.parquet(paths[2]).collect()] == ["bad.txt"]


def test_columns_of_unknown_type_are_split_once(spark, tmp_path):
    _write(str(tmp_path / "a.csv"), 'a,"odd name,;",note\n1,2,"x, ""y"""\n3,4.5,\n')
    df = csvsrc.read_csv_typed(spark, str(tmp_path), {"a": "bigint"})
    assert sorted(map(tuple, df.collect())) == [(1, 2.0, 'x, "y"'), (3, 4.5, None)]
    assert df.columns == ["a", "odd name,;", "note"]
    assert "from_csv" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_checked_lines_are_split_once(spark, tmp_path):
    _write(str(tmp_path / "a.csv"), 'a,b\n1,"2"\n')
    df = csvsrc.read_csv_typed(spark, str(tmp_path), {"a": "bigint", "b": "bigint"})
    assert [tuple(r) for r in df.collect()] == [(1, 2)]
    assert df._jdf.queryExecution().optimizedPlan().toString().count("concat(_line#") == 1


def test_many_tasks_can_read_the_lines_of_one_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csvsrc, "LINE_GROUP_BYTES", 4096)
    _write(str(tmp_path / "a.csv.gz"), "a\n" + "".join(f"{i * 7919}\n" for i in range(20_000)), compress=True)
    saved = csvsrc.read_csv_lines(spark, str(tmp_path)).rows.inputFiles()
    groups = [pq.ParquetFile(path.removeprefix("file://")).num_row_groups for path in saved]
    assert max(groups) > 1
