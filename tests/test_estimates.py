"""Approximate, sampled and profiling reports against exact brute-force counts."""

from __future__ import annotations

import math

import duckdb
import pytest

from cartload.plans import reports
from tests.conftest import data_dir

MONTH = "regexp_extract(source_file, '(\\d{4}-\\d{2})[^/]*$', 1)"


def _q(tables, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW yellow_trips AS SELECT * FROM '{tables}/yellow_trips.parquet'")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_routes_within_five_percent(spark, scale):
    tables = data_dir(scale)
    exact = {
        m: (n, d)
        for m, n, d in _q(
            tables,
            "SELECT strftime(tpep_pickup_datetime, '%Y-%m'), count(*), count(DISTINCT (PULocationID, DOLocationID)) "
            "FROM yellow_trips GROUP BY 1",
        )
    }
    got = {r[0]: (r[1], r[2]) for r in reports.approx_distinct_routes(spark, tables).collect()}
    assert set(got) == set(exact)
    for m, (n, d) in exact.items():
        assert got[m][0] == n
        assert abs(got[m][1] - d) <= 0.05 * d, (m, got[m], d)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fare_quantiles_rank_error(spark, scale):
    tables = data_dir(scale)
    values: dict = {}
    for m, v in _q(tables, f"SELECT {MONTH}, total_amount FROM yellow_trips"):
        values.setdefault(m, []).append(v)
    got = {r["file_month"]: r for r in reports.fare_quantiles(spark, tables).collect()}
    assert set(got) == set(values)
    for m, vs in values.items():
        vs.sort()
        n = len(vs)
        r = got[m]
        assert r["n_records"] == n
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = sum(1 for x in vs if x < r[col])
            hi = sum(1 for x in vs if x <= r[col])
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (m, col)


def test_sample_trips_by_month(spark):
    tables = data_dir("sf0.01")
    a = reports.sample_trips_by_month(spark, tables, seed=1)
    rows = a.collect()
    keys = [(r["source_file"], r["file_row"]) for r in rows]
    assert len(keys) == len(set(keys))
    again = {(r["source_file"], r["file_row"]) for r in reports.sample_trips_by_month(spark, tables, seed=1).collect()}
    other = {(r["source_file"], r["file_row"]) for r in reports.sample_trips_by_month(spark, tables, seed=2).collect()}
    assert set(keys) == again and set(keys) != other
    per_month = dict(_q(tables, f"SELECT {MONTH}, count(*) FROM yellow_trips GROUP BY 1"))
    kept: dict = {}
    for f, _ in keys:
        m = f.rsplit("_", 1)[-1][:7]
        kept[m] = kept.get(m, 0) + 1
    for m, n in per_month.items():
        assert abs(kept.get(m, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
    assert a.columns == spark.read.parquet(f"{tables}/yellow_trips.parquet").columns


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_column_profile(spark, scale):
    tables = data_dir(scale)
    t = spark.read.parquet(f"{tables}/yellow_trips.parquet")
    got = {r["column_name"]: r for r in reports.column_profile(spark, tables).collect()}
    assert list(got) == t.columns
    for c in t.columns:
        values = [r[0] for r in _q(tables, f'SELECT "{c}" FROM yellow_trips')]
        present = [v for v in values if v is not None]
        exp = (len(values), len(values) - len(present), len(set(present)))
        assert (got[c]["n_rows"], got[c]["n_null"], got[c]["n_distinct"]) == exp, c
