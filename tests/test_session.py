"""Broadcast size checks and catalog names."""

from __future__ import annotations

import contextlib
import io

from cartload.session import estimated_row_bytes, sized_broadcast
from cartload.sinks.tables import catalog_name


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_broadcast_only_within_bounds(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")
        hinted = big.join(sized_broadcast(small), "k")
        assert "BroadcastHashJoin" in _plan(hinted)
        refused = big.join(sized_broadcast(small, max_rows=5), "k")
        assert "BroadcastHashJoin" not in _plan(refused)
        too_wide = big.join(sized_broadcast(small, max_bytes=10 * estimated_row_bytes(small.schema) - 1), "k")
        assert "BroadcastHashJoin" not in _plan(too_wide)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_catalog_names_keep_distinct_targets_apart():
    names = ["yellow_taxi_data", " yellow_taxi_data", "Yellow_Taxi_Data", "yellow taxi", "x__41", "A"]
    encoded = [catalog_name(n) for n in names]
    assert len(set(encoded)) == len(names)
    assert catalog_name("yellow_taxi_data") == "yellow_taxi_data"
    assert all(c == c.lower() and c.replace("_", "").isalnum() for c in encoded)
