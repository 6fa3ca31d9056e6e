"""Unbroken streaks of trips per pickup zone, from a stream of trip records.

A record continues a streak if it was picked up at most ``gap`` seconds after
the record before it. Records may arrive in any order and however late: a
record that closes the gap between two streaks joins them.

Records of one zone within one span of ``gap`` seconds always belong together,
so a batch is first reduced to one row per zone and span. Only these rows and the
zone's known streaks are put in order, whose number is bounded by time and not
by the number of trips. A busy zone therefore never lands in one task as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartload.streaming.batches import run_to_end
from cartload.streaming.trips import MAX_FILES, trip_stream
from cartload.streaming.upserts import read_table, write_changes

GAP = 900  # seconds

_KEYS = ["PULocationID", "streak_start"]
_SCHEMA = "PULocationID bigint, streak_start timestamp_ntz, last_pickup timestamp_ntz, n_trips bigint, revenue double"


def _spans(trips: DataFrame, gap: int) -> DataFrame:
    """Records reduced to one row per zone and fixed span of ``gap`` seconds."""
    since = F.expr("CAST(CAST(tpep_pickup_datetime - TIMESTAMP_NTZ'1970-01-01' AS INTERVAL SECOND) AS DECIMAL(20, 6))")
    spans = trips.groupBy("PULocationID", F.floor(since / gap).alias("_span")).agg(
        F.min("tpep_pickup_datetime").alias("streak_start"),
        F.max("tpep_pickup_datetime").alias("last_pickup"),
        F.count(F.lit(1)).alias("n_trips"),
        F.sum("total_amount").alias("revenue"),
    )
    return spans.drop("_span")


def join_streaks(known: DataFrame, trips: DataFrame, gap: int = GAP) -> DataFrame:
    """The streaks that new trip records start, extend or join, and those that they take the place of.

    A streak that became part of one with an earlier start has ``gone`` set. Records
    without a pickup time form one streak per zone, without times.
    """
    new = _spans(trips, gap)
    zones = new.select(F.col("PULocationID").alias("_zone")).distinct()
    touched = known.join(zones, F.col("PULocationID").eqNullSafe(F.col("_zone")), "left_semi")
    parts = touched.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
    in_zone = Window.partitionBy("PULocationID").orderBy("streak_start", "last_pickup")
    reach = F.max("last_pickup").over(in_zone.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.col("streak_start") > reach + F.make_dt_interval(secs=F.lit(gap))
    begins = F.col("streak_start").isNotNull() & F.coalesce(apart, F.lit(True))
    joined = (
        parts.withColumn("_begins", begins.cast("int"))
        .withColumn("_streak", F.sum("_begins").over(in_zone.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("PULocationID", "_streak")
        .agg(
            F.min("streak_start").alias("_start"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("n_trips").alias("n_trips"),
            F.sum("revenue").alias("revenue"),
            F.max("_new").alias("_changed"),
            F.collect_list(F.when(~F.col("_new"), F.col("streak_start"))).alias("_parts"),
        )
        .where("_changed")
    )
    starts = F.array_distinct(F.concat(F.array("_start"), F.col("_parts")))
    return joined.withColumn("streak_start", F.explode(starts)).select(
        *_KEYS, "last_pickup", "n_trips", "revenue", (~F.col("streak_start").eqNullSafe(F.col("_start"))).alias("gone")
    )


def zone_streaks(
    spark: SparkSession, source: str, out: str, checkpoint: str, gap: int = GAP, max_files: int = MAX_FILES
) -> None:
    """Keep a table of streaks up to date with the trip files that arrive below ``source``."""

    def batch(df: DataFrame, batch_id: int) -> None:
        known = read_table(df.sparkSession, out, _SCHEMA, _KEYS, before=batch_id)
        write_changes(join_streaks(known, df, gap), out, _SCHEMA, _KEYS, batch_id)

    stream = trip_stream(spark, source, max_files=max_files)
    run_to_end(
        lambda: stream.writeStream.foreachBatch(batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def zone_streaks_table(spark: SparkSession, out: str) -> DataFrame:
    """One row per streak, single records included."""
    return read_table(spark, out, _SCHEMA, _KEYS)
