"""Streams that update rows: streaks of trips, and revenue under redelivered files."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from cartload.plans import deliveries
from cartload.session import work_path
from cartload.streaming import upserts
from cartload.streaming.streaks import zone_streaks, zone_streaks_table
from cartload.streaming.trips import YELLOW_SCHEMA
from cartload.streaming.zone_revenue import refresh_zone_revenue, zone_revenue_table

START = dt.datetime(2024, 3, 31, 0, 0)  # a clock change in many time zones


def plain_streaks(rows):
    out = []
    for zone, at, amount in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or dt.datetime.min)):
        last = out[-1] if out else None
        joins = last and last[0] == zone and (at is None or (last[2] is not None and (at - last[2]).total_seconds() <= 900))
        if joins:
            out[-1] = (zone, last[1], at, last[3] + 1, last[4] + amount)
        else:
            out.append((zone, at, at, 1, amount))
    return set(out)


def test_streaks_do_not_depend_on_arrival(spark, monkeypatch):
    monkeypatch.setattr(upserts, "SNAPSHOT_EVERY", 3)
    rng = random.Random(5)
    rows = [(rng.choice([1, 1, 2, None]), START + dt.timedelta(seconds=rng.randrange(200_000)), 1.0) for _ in range(400)]
    rows += [(3, START + dt.timedelta(seconds=s), 2.0) for s in (0, 900, 1801, 1801)] + [(3, None, 4.0), (3, None, 4.0)]
    rng.shuffle(rows)
    work = work_path(spark, "streaks")
    for part in range(5):
        trips = spark.createDataFrame(rows[part::5], "PULocationID bigint, tpep_pickup_datetime timestamp_ntz, total_amount double")
        given = [f.split()[0] for f in YELLOW_SCHEMA.split(", ")]
        missing = {c: F.lit(None).cast("string") for c in ("source_file", "store_and_fwd_flag")}
        trips.withColumns(missing).select(*[c for c in given if c in (*trips.columns, *missing)]).coalesce(1).write.mode(
            "append"
        ).parquet(f"{work}/in")
        zone_streaks(spark, f"{work}/in", f"{work}/out", f"{work}/checkpoint")
    zone_streaks(spark, f"{work}/in", f"{work}/out", f"{work}/checkpoint")  # nothing new
    assert {tuple(r) for r in zone_streaks_table(spark, f"{work}/out").collect()} == plain_streaks(rows)


def day(zone, *amounts, date="2024-01-02"):
    return "".join(f"{date} 10:00:00,{zone},{a}\n" for a in amounts)


HEAD = "tpep_pickup_datetime,PULocationID,total_amount\n"
# Made-up deliveries: replaced, emptied, rejected and repeated files.
GIVEN = [
    (1, "a.csv", HEAD + day(1, 5, 5) + day(2, 7)),
    (2, "b.csv", HEAD + day(1, 1) + day("", 3) + ",,\n"),
    (3, "a.csv", HEAD + day("x", 9)),
    (4, "a.csv", HEAD + day(1, 6) + day(3, "")),
    (5, "b.csv", HEAD),
    (6, "c.csv", HEAD + day(4, 2.5, date="2024-01-03")),
]
LEFT = {("2024-01-02", 1, 1, 6.0, 5), ("2024-01-02", 3, 1, 0.0, 4), ("2024-01-03", 4, 1, 2.5, 6)}


def test_revenue_follows_redeliveries(spark):
    for batches in ([GIVEN], [GIVEN[:3], GIVEN[2:4], GIVEN[4:5], GIVEN[5:]]):
        work = work_path(spark, "revenue")
        for rows in batches:
            new = spark.createDataFrame(rows, "delivery_id bigint, file_name string, content string")
            new.coalesce(1).write.mode("append").parquet(f"{work}/in")
            refresh_zone_revenue(spark, f"{work}/in", f"{work}/store", f"{work}/out", f"{work}/checkpoint")
        got = {(str(r[0]), *r[1:]) for r in zone_revenue_table(spark, f"{work}/out").collect()}
        assert got == LEFT
    assert deliveries.quarantine(spark, f"{work}/store").count() == 1
