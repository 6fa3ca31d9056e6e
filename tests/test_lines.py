"""Raw-line operators against a plain-Python reading of the same lines."""

from __future__ import annotations

import csv
import datetime
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from cartload.functions.casts import INTEGER_TEXT, TIMESTAMP_TEXT, cast_columns, convert_or_fail
from cartload.functions.nulls import NA_TOKENS
from cartload.operators.validate import judge_lines
from cartload.plans import audits
from cartload.schemas import YELLOW_COLUMNS, YELLOW_TYPE_MAP
from tests.conftest import data_dir
from tests.oracle import assert_same_rows


def _lines(tables):
    return duckdb.sql(
        f"SELECT file_name, line_no, line FROM '{tables}/trip_csv_lines.parquet' ORDER BY 1, 2"
    ).fetchall()


def _split(text):
    return next(csv.reader([text]))


def _data(tables):
    out = []
    for f, n, line in _lines(tables):
        text = line[:-1] if line.endswith("\r") else line
        if n > 1 and text != "":
            out.append((f, n, text))
    return out


def _headers(tables):
    return {f: _split(line[:-1] if line.endswith("\r") else line) for f, n, line in _lines(tables) if n == 1}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_normalize_nulls_matches_python_csv(spark, scale):
    tables = data_dir(scale)
    expected = {(f, n): [None if x in NA_TOKENS else x for x in _split(t)] for f, n, t in _data(tables)}
    got = {(r[0], r[1]): list(r[2]) for r in audits.normalize_nulls(spark, tables).collect()}
    assert got == expected


def _convert(text, t):
    if text is None:
        return True, None
    if t == "bigint":
        m = re.match(INTEGER_TEXT, text)
        if not m:
            return False, None
        v = int(m.group(1))
        return (-(2**63) <= v < 2**63), v
    if t == "double":
        try:
            return True, float(text)
        except ValueError:
            return False, None
    if t == "timestamp_ntz":
        if not re.match(TIMESTAMP_TEXT, text):
            return False, None
        try:
            return True, datetime.datetime.fromisoformat(text)
        except ValueError:
            return False, None
    return True, text


def _judge(tables):
    heads = _headers(tables)
    out = {}
    for f, n, text in _data(tables):
        raw = _split(text)
        h = heads[f]
        ok = not any(x != "" for x in raw[len(h):])
        vals = {}
        fields = [None if x in NA_TOKENS else x for x in raw]
        for c in YELLOW_COLUMNS:
            v = fields[h.index(c)] if c in h and h.index(c) < len(fields) else None
            good, conv = _convert(v, YELLOW_TYPE_MAP.get(c, "string"))
            ok = ok and good
            vals[c] = conv
        out[(f, n)] = (ok, vals)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validate_csv_lines_matches_python(spark, scale):
    tables = data_dir(scale)
    expected = _judge(tables)
    rows = audits.validate_csv_lines(spark, tables).collect()
    assert len(rows) == len(expected)
    for r in rows:
        ok, vals = expected[(r["file_name"], r["line_no"])]
        assert r["valid"] == ok, (r["file_name"], r["line_no"])
        if ok:
            for c in YELLOW_COLUMNS:
                assert r[c] == vals[c], (r["file_name"], r["line_no"], c, r[c], vals[c])
        else:
            assert all(r[c] is None for c in YELLOW_COLUMNS)
    assert any(not r["valid"] for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_audit_accounts_for_every_line(spark, scale):
    tables = data_dir(scale)
    judged = _judge(tables)
    lines = _lines(tables)
    expected = {}
    for f, n, line in lines:
        e = expected.setdefault(f, {"n_lines": 0, "n_blank": 0, "n_data": 0, "n_valid": 0, "n_invalid": 0, "seen": set(), "n_repeated": 0})
        text = line[:-1] if line.endswith("\r") else line
        e["n_lines"] += 1
        if text == "":
            e["n_blank"] += 1
        elif n > 1:
            e["n_data"] += 1
            e["n_valid" if judged[(f, n)][0] else "n_invalid"] += 1
            if line in e["seen"]:
                e["n_repeated"] += 1
            e["seen"].add(line)
    got = {r["file_name"]: r.asDict() for r in audits.load_audit(spark, tables).collect()}
    assert set(got) == set(expected)
    for f, e in expected.items():
        for k in ("n_lines", "n_blank", "n_data", "n_valid", "n_invalid", "n_repeated"):
            assert got[f][k] == e[k], (f, k)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_header_drift_report_matches_sql(spark, scale):
    tables = data_dir(scale)
    assert_same_rows(audits.header_drift_report(spark, tables), tables, audits.HEADER_DRIFT_REPORT_SQL)


@pytest.mark.parametrize(("kind", "match"), [("bigint", "regexp_extract"), ("double", "rlike"), ("timestamp_ntz", "rlike")])
def test_each_text_is_matched_once(spark, kind, match):
    assert str(convert_or_fail(F.col("text"), kind, "text")).lower().count(match) == 1


def test_columns_are_looked_up_once_per_file(spark):
    # Made-up lines of two files that order their columns differently.
    rows = [("a", 1, "x,y"), ("a", 2, "1,2.5"), ("b", 1, "Y,X"), ("b", 2, "3.5,4"), ("b", 3, "no,5")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    judged = judge_lines(lines, {"x": "bigint", "y": "double"}, ["x", "y"])
    found = judged.orderBy("file_name", "line_no").select("x", "y", "reason").collect()
    assert [tuple(r) for r in found] == [(1, 2.5, None), (4, 3.5, None), (None, None, "bad y: no")]
    plan = judged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(", x) - 1)") == 1


def test_code_for_wide_frames_is_short_enough_to_be_compiled(spark, capsys):
    text = spark.range(1).select(*[F.concat("id", F.lit("")).alias(f"c{i}") for i in range(30)])
    typed = cast_columns(text, {f"c{i}": "bigint" if i % 2 else "double" for i in range(30)})
    typed.explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # bytes; the JVM only interprets longer methods
    assert typed.first()["c1"] == 0
