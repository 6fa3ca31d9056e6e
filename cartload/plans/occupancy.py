"""Reports on trips that overlap in time: cabs under way and trips that could be shared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartload.plans.reports import yellow, zones
from cartload.schemas import YELLOW_COLUMNS
from cartload.session import sized_broadcast

_HOUR = 3_600_000_000  # microseconds


def trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clock hour, the most trips under way at once and the minutes that cabs were occupied.

    A pickup counts one up and a dropoff one down. The changes are summed per
    instant first, so a busy hour is at most as long as its distinct instants.
    The only window over all data runs over one row per hour; it carries the
    trips that are still under way into the next hour.
    """
    trips = yellow(spark, tables_dir).where("tpep_dropoff_datetime > tpep_pickup_datetime")
    change = F.explode(
        F.array(
            F.struct(F.col("tpep_pickup_datetime").alias("at"), F.lit(1).alias("by")),
            F.struct(F.col("tpep_dropoff_datetime").alias("at"), F.lit(-1).alias("by")),
        )
    ).alias("c")
    instants = trips.select(change).groupBy("c.at").agg(F.sum("c.by").alias("by"))
    passed = (F.minute("at").cast("bigint") * 60_000_000 + F.expr("extract(SECOND FROM at)") * 1_000_000).cast("bigint")
    instants = instants.select(F.date_trunc("hour", "at").cast("timestamp_ntz").alias("hour_start"), passed.alias("passed"), "by")
    in_hour = Window.partitionBy("hour_start").orderBy("passed").rowsBetween(Window.unboundedPreceding, 0)
    hours = (
        instants.withColumn("level", F.sum("by").over(in_hour))
        .groupBy("hour_start")
        .agg(
            F.sum("by").alias("net"),
            F.max("level").alias("top"),
            F.min("passed").alias("first"),
            F.sum(F.col("by") * (_HOUR - F.col("passed"))).alias("area"),
        )
    )
    by_time = Window.orderBy("hour_start")
    hours = hours.withColumn("after", F.sum("net").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    hours = hours.withColumn("before", F.col("after") - F.col("net")).withColumn("next", F.lead("hour_start").over(by_time))
    busy = hours.select(
        "hour_start",
        F.greatest(F.col("before") + F.col("top"), F.when(F.col("first") > 0, F.col("before"))).alias("peak_trips"),
        ((F.col("before") * _HOUR + F.col("area")) / 60_000_000.0).alias("occupied_minutes"),
    )
    # Hours in which no trip starts or ends, but some are under way.
    quiet = hours.where((F.col("after") > 0) & (F.col("next") > F.expr("hour_start + INTERVAL '1' HOUR"))).select(
        F.explode(F.expr("sequence(hour_start + INTERVAL '1' HOUR, next - INTERVAL '1' HOUR, INTERVAL '1' HOUR)")).alias("hour_start"),
        F.col("after").alias("peak_trips"),
        (F.col("after") * 60.0).alias("occupied_minutes"),
    )
    return busy.unionByName(quiet).where("peak_trips > 0")


TRIPS_UNDER_WAY_SQL = """
WITH t AS (SELECT tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d FROM yellow_trips
           WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
h AS (SELECT unnest(generate_series(date_trunc('hour', p), d - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour_start, p, d
      FROM t),
c AS (SELECT hour_start, greatest(p, hour_start) AS p, least(d, hour_start + INTERVAL 1 HOUR) AS d FROM h),
e AS (SELECT hour_start, p AS moment, 1 AS step FROM c UNION ALL SELECT hour_start, d, -1 FROM c),
l AS (SELECT hour_start, sum(step) OVER (PARTITION BY hour_start ORDER BY moment) AS level FROM e),
m AS (SELECT hour_start, max(level) AS peak FROM l GROUP BY 1)
SELECT hour_start, CAST(any_value(peak) AS BIGINT) AS peak_trips,
       sum(date_diff('microsecond', p, d)) / 60000000.0 AS occupied_minutes
FROM c JOIN m USING (hour_start) GROUP BY 1
"""


def poolable_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup zone, its trips and those that another trip to the same borough could have joined.

    Two trips can share a cab when their pickups are at most 600 seconds
    apart. Trips are first counted per zone, borough and instant. Each instant
    is then compared with its neighbours within its day; instants near
    midnight are also lent to the next day, so no zone's trips meet in one task.
    """
    trips = yellow(spark, tables_dir).select(YELLOW_COLUMNS).distinct()
    boroughs = zones(spark, tables_dir).where("Borough <> 'Unknown'")
    counted = trips.groupBy("PULocationID", "DOLocationID", F.col("tpep_pickup_datetime").alias("at")).agg(
        F.count(F.lit(1)).alias("n")
    )
    named = counted.join(
        sized_broadcast(boroughs.select(F.col("LocationID").alias("DOLocationID"), "Borough")), "DOLocationID", "left"
    )
    instants = named.groupBy("PULocationID", "Borough", "at").agg(F.sum("n").alias("n"))
    reach = "INTERVAL '600' SECOND"
    days = F.expr(f"array_distinct(array(to_date(at), to_date(at - {reach}), to_date(at + {reach})))")
    lent = instants.withColumn("day", F.explode(days))
    near = Window.partitionBy("PULocationID", "Borough", "day").orderBy("at")
    lent = lent.withColumn("back", F.lag("at").over(near)).withColumn("ahead", F.lead("at").over(near))
    close = F.expr(f"n > 1 OR coalesce(at - back <= {reach}, false) OR coalesce(ahead - at <= {reach}, false)")
    poolable = F.when(F.col("Borough").isNotNull() & close, F.col("n")).otherwise(0)
    return (
        lent.withColumn("poolable", poolable)
        .where("day = to_date(at)")
        .groupBy("PULocationID")
        .agg(F.sum("n").alias("n_trips"), F.sum("poolable").alias("n_poolable"))
    )


POOLABLE_TRIPS_SQL = """
WITH t AS (SELECT row_number() OVER () AS id, * FROM
           (SELECT DISTINCT * EXCLUDE (source_file, file_row) FROM yellow_trips)),
b AS (SELECT t.id, t.PULocationID, t.tpep_pickup_datetime AS moment, z.Borough FROM t
      LEFT JOIN taxi_zones z ON z.LocationID = t.DOLocationID AND z.Borough <> 'Unknown'),
p AS (SELECT *, count(*) OVER (PARTITION BY PULocationID, Borough ORDER BY moment
              RANGE BETWEEN INTERVAL 600 SECOND PRECEDING AND INTERVAL 600 SECOND FOLLOWING) AS near FROM b)
SELECT PULocationID, count(*) AS n_trips,
       count(*) FILTER (WHERE Borough IS NOT NULL AND near > 1) AS n_poolable
FROM p GROUP BY 1
"""
