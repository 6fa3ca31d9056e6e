"""Graph queries against a plain-Python computation on the same flows."""

from __future__ import annotations

import duckdb
import pytest

from cartload.plans import graphs
from tests.conftest import data_dir


def _flows(tables):
    return duckdb.sql(
        f"""SELECT PULocationID, DOLocationID, count(*) FROM (
              SELECT PULocationID, DOLocationID FROM '{tables}/yellow_trips.parquet'
              UNION ALL SELECT PULocationID, DOLocationID FROM '{tables}/green_trips.parquet') GROUP BY 1, 2"""
    ).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_zone_flow_rank_matches_power_iteration(spark, scale):
    tables = data_dir(scale)
    flows = _flows(tables)
    nodes = sorted({u for u, _, _ in flows} | {v for _, v, _ in flows})
    out = {}
    for u, _, w in flows:
        out[u] = out.get(u, 0) + w
    n = len(nodes)
    r = {v: 1.0 / n for v in nodes}
    for _ in range(1000):
        d = sum(r[v] for v in nodes if v not in out)
        nr = {v: 0.15 / n + 0.85 * d / n for v in nodes}
        for u, v, w in flows:
            nr[v] += 0.85 * r[u] * w / out[u]
        diff = sum(abs(nr[v] - r[v]) for v in nodes)
        r = nr
        if diff < 1e-14:
            break
    got = {row["location_id"]: row["flow_rank"] for row in graphs.zone_flow_rank(spark, tables).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-9
    for v in nodes:
        assert abs(got[v] - r[v]) < 1e-9, v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_zone_connected_components_matches_union_find(spark, scale):
    tables = data_dir(scale)
    flows = _flows(tables)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v, _ in flows:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    exp = {x: (min(g), len(g)) for g in groups.values() for x in g}
    got = {r["location_id"]: (r["component_id"], r["component_size"]) for r in graphs.zone_connected_components(spark, tables).collect()}
    assert got == exp
