"""Reports over loaded trip tables.

Each report is a function ``(spark, tables_dir)`` reading the Parquet
tables in ``tables_dir`` (``yellow_trips``, ``green_trips``,
``taxi_zones``) and returning a DataFrame. Where a report can be stated in
SQL, the SQL beside it (DuckDB dialect, tables as views under their names)
says what it returns, and the tests compare the two.

Plans follow three rules: aggregate the trips before joining the zone
lookup, so joins see pre-aggregated rows; broadcast a lookup only after
checking its size; and rank within groups with a window whose partial group
limit runs before the shuffle, so the hot pickup zone is never gathered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartload.functions.trips import (
    file_month,
    file_year_month,
    lookup_text,
    pickup_date,
    pickup_month,
    usable_duration,
)
from cartload.operators.dedupe import first_copies
from cartload.operators.stats import exact_median
from cartload.operators.topk import top_k_per_group
from cartload.schemas import YELLOW_COLUMNS
from cartload.session import save_table, sized_broadcast


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "yellow_trips")


def green(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "green_trips")


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "taxi_zones")


# --------------------------------------------------------------- daily


def trips_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue and mean distance per pickup date."""
    return (
        yellow(spark, tables_dir)
        .groupBy(pickup_date().alias("pickup_date"))
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.sum("total_amount").alias("revenue"),
            F.avg("trip_distance").alias("avg_distance"),
        )
    )


TRIPS_PER_DAY_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS n_trips,
       sum(total_amount) AS revenue, avg(trip_distance) AS avg_distance
FROM yellow_trips GROUP BY 1
"""


def trip_distance_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pickup month in distance bands."""
    d = F.col("trip_distance")
    band = (
        F.when(d <= 1, "up_to_1")
        .when(d <= 3, "1_to_3")
        .when(d <= 7, "3_to_7")
        .when(d <= 10, "7_to_10")
        .otherwise("over_10")
    )
    return (
        yellow(spark, tables_dir)
        .groupBy(pickup_month().alias("pickup_month"), band.alias("band"))
        .agg(F.count(F.lit(1)).alias("n_trips"))
    )


TRIP_DISTANCE_BANDS_SQL = """
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
       CASE WHEN trip_distance <= 1 THEN 'up_to_1' WHEN trip_distance <= 3 THEN '1_to_3'
            WHEN trip_distance <= 7 THEN '3_to_7' WHEN trip_distance <= 10 THEN '7_to_10'
            ELSE 'over_10' END AS band,
       count(*) AS n_trips
FROM yellow_trips GROUP BY 1, 2
"""


def longest_trip_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest trip record of each pickup date (ties: smallest file, then row)."""
    t = yellow(spark, tables_dir).select(
        pickup_date().alias("pickup_date"), "source_file", "file_row", "trip_distance"
    )
    top = top_k_per_group(
        t,
        ["pickup_date"],
        [F.col("trip_distance").desc(), F.col("source_file"), F.col("file_row")],
        1,
        "_rank",
    )
    return top.drop("_rank")


LONGEST_TRIP_PER_DAY_SQL = """
SELECT pickup_date, source_file, file_row, trip_distance FROM (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, source_file, file_row, trip_distance,
         row_number() OVER (PARTITION BY CAST(tpep_pickup_datetime AS DATE)
                            ORDER BY trip_distance DESC, source_file, file_row) AS rn
  FROM yellow_trips) WHERE rn = 1
"""


def top_pickup_zones_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three pickup zones with the highest revenue per pickup date, with names."""
    per_zone = (
        yellow(spark, tables_dir)
        .groupBy(pickup_date().alias("pickup_date"), "PULocationID")
        .agg(F.sum("total_amount").alias("revenue"))
    )
    top = top_k_per_group(
        per_zone, ["pickup_date"], [F.col("revenue").desc(), F.col("PULocationID")], 3, "zone_rank"
    )
    names = zones(spark, tables_dir).select(
        F.col("LocationID").alias("PULocationID"), lookup_text("Zone").alias("zone")
    )
    return top.join(sized_broadcast(names), "PULocationID", "left").select(
        "pickup_date", "zone_rank", "PULocationID", "zone", "revenue"
    )


TOP_PICKUP_ZONES_BY_REVENUE_SQL = """
WITH r AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, PULocationID, sum(total_amount) AS revenue
  FROM yellow_trips GROUP BY 1, 2),
k AS (
  SELECT *, row_number() OVER (PARTITION BY pickup_date ORDER BY revenue DESC, PULocationID) AS zone_rank
  FROM r)
SELECT k.pickup_date, CAST(k.zone_rank AS INTEGER) AS zone_rank, k.PULocationID,
       CASE WHEN z.Zone IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
            '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
            THEN NULL ELSE z.Zone END AS zone,
       k.revenue
FROM k LEFT JOIN taxi_zones z ON z.LocationID = k.PULocationID WHERE k.zone_rank <= 3
"""


def top_tip_dropoff_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup zone, the dropoff zone of its trip with the largest tip."""
    t = yellow(spark, tables_dir).where(F.col("tip_amount").isNotNull()).select(
        "PULocationID", "DOLocationID", F.col("tip_amount").alias("max_tip")
    )
    top = top_k_per_group(
        t, ["PULocationID"], [F.col("max_tip").desc(), F.col("DOLocationID")], 1, "_rank"
    )
    return top.drop("_rank")


TOP_TIP_DROPOFF_ZONE_SQL = """
SELECT PULocationID, DOLocationID, tip_amount AS max_tip FROM (
  SELECT PULocationID, DOLocationID, tip_amount,
         row_number() OVER (PARTITION BY PULocationID ORDER BY tip_amount DESC, DOLocationID) AS rn
  FROM yellow_trips WHERE tip_amount IS NOT NULL) WHERE rn = 1
"""


def zone_pair_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin-destination matrix: trips, revenue and mean minutes per zone pair."""
    return (
        yellow(spark, tables_dir)
        .groupBy("PULocationID", "DOLocationID")
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.sum("total_amount").alias("revenue"),
            F.avg(usable_duration()).alias("avg_minutes"),
        )
    )


ZONE_PAIR_FLOWS_SQL = """
SELECT PULocationID, DOLocationID, count(*) AS n_trips, sum(total_amount) AS revenue,
       avg(CASE WHEN tpep_dropoff_datetime >= tpep_pickup_datetime
                THEN date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0
           END) AS avg_minutes
FROM yellow_trips GROUP BY 1, 2
"""


def borough_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue per pickup month and pickup borough."""
    per_zone = (
        yellow(spark, tables_dir)
        .groupBy(pickup_month().alias("pickup_month"), "PULocationID")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("r"))
    )
    boroughs = zones(spark, tables_dir).select(F.col("LocationID").alias("PULocationID"), F.col("Borough").alias("borough"))
    return (
        per_zone.join(sized_broadcast(boroughs), "PULocationID", "left")
        .groupBy("pickup_month", "borough")
        .agg(F.sum("n").alias("n_trips"), F.sum("r").alias("revenue"))
    )


BOROUGH_MONTHLY_REVENUE_SQL = """
SELECT strftime(t.tpep_pickup_datetime, '%Y-%m') AS pickup_month, z.Borough AS borough,
       count(*) AS n_trips, sum(t.total_amount) AS revenue
FROM yellow_trips t LEFT JOIN taxi_zones z ON z.LocationID = t.PULocationID
GROUP BY 1, 2
"""


def payment_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each payment type among the records of each file month."""
    counts = (
        yellow(spark, tables_dir)
        .groupBy(file_month().alias("file_month"), "payment_type")
        .agg(F.count(F.lit(1)).alias("n_trips"))
    )
    month_total = F.sum("n_trips").over(Window.partitionBy("file_month"))
    return counts.withColumn("share", F.col("n_trips") / month_total)


PAYMENT_TYPE_MIX_SQL = """
SELECT file_month, payment_type, n_trips, n_trips / sum(n_trips) OVER (PARTITION BY file_month) AS share
FROM (SELECT regexp_extract(source_file, '(\\d{4}-\\d{2})[^/]*$', 1) AS file_month, payment_type,
             count(*) AS n_trips
      FROM yellow_trips GROUP BY 1, 2)
"""


def hourly_demand_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per pickup zone and hour of day, with the number of distinct dates."""
    return (
        yellow(spark, tables_dir)
        .groupBy("PULocationID", F.hour("tpep_pickup_datetime").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.count_distinct(pickup_date()).alias("n_days"),
        )
    )


HOURLY_DEMAND_BY_ZONE_SQL = """
SELECT PULocationID, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS n_trips,
       count(DISTINCT CAST(tpep_pickup_datetime AS DATE)) AS n_days
FROM yellow_trips GROUP BY 1, 2
"""


def trip_duration_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration statistics in minutes per pickup zone over usable dropoffs.

    The median is exact: values are counted per (zone, minutes) first, so
    the hot pickup zone contributes its distinct durations, not its rows.
    """
    d = yellow(spark, tables_dir).select("PULocationID", usable_duration().alias("minutes")).where(
        F.col("minutes").isNotNull()
    )
    stats = d.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.avg("minutes").alias("avg_minutes"),
        F.min("minutes").alias("min_minutes"),
        F.max("minutes").alias("max_minutes"),
    )
    med = exact_median(d, ["PULocationID"], "minutes", "median_minutes")
    return stats.join(med, "PULocationID")


TRIP_DURATION_BY_ZONE_SQL = """
WITH d AS (
  SELECT PULocationID, date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0 AS m
  FROM yellow_trips
  WHERE tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime >= tpep_pickup_datetime)
SELECT PULocationID, count(*) AS n_trips, avg(m) AS avg_minutes, min(m) AS min_minutes,
       max(m) AS max_minutes, median(m) AS median_minutes
FROM d GROUP BY 1
"""


def fare_per_mile_by_ratecode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total fare over total distance per rate code, for trips with a positive distance."""
    return (
        yellow(spark, tables_dir)
        .where(F.col("trip_distance") > 0)
        .groupBy("RatecodeID")
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            (F.sum("fare_amount") / F.sum("trip_distance")).alias("fare_per_mile"),
        )
    )


FARE_PER_MILE_BY_RATECODE_SQL = """
SELECT RatecodeID, count(*) AS n_trips, sum(fare_amount) / sum(trip_distance) AS fare_per_mile
FROM yellow_trips WHERE trip_distance > 0 GROUP BY 1
"""


def vendor_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, passengers and revenue per vendor and file month."""
    return (
        yellow(spark, tables_dir)
        .groupBy("VendorID", file_month().alias("file_month"))
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("bigint").alias("n_passengers"),
            F.sum("total_amount").alias("revenue"),
        )
    )


VENDOR_MONTHLY_SUMMARY_SQL = """
SELECT VendorID, regexp_extract(source_file, '(\\d{4}-\\d{2})[^/]*$', 1) AS file_month,
       count(*) AS n_trips, CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS n_passengers,
       sum(total_amount) AS revenue
FROM yellow_trips GROUP BY 1, 2
"""


def airport_trips_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily pickups and dropoffs at zones whose service zone is 'Airports'."""
    airports = sized_broadcast(
        zones(spark, tables_dir).where(F.col("service_zone") == "Airports").select("LocationID").distinct()
    )
    t = yellow(spark, tables_dir).select(pickup_date().alias("pickup_date"), "PULocationID", "DOLocationID")
    pu = airports.select(F.col("LocationID").alias("PULocationID"), F.lit(1).alias("_pu"))
    do = airports.select(F.col("LocationID").alias("DOLocationID"), F.lit(1).alias("_do"))
    flagged = t.join(pu, "PULocationID", "left").join(do, "DOLocationID", "left")
    return (
        flagged.where(F.col("_pu").isNotNull() | F.col("_do").isNotNull())
        .groupBy("pickup_date")
        .agg(
            F.count("_pu").alias("n_pickups"),
            F.count("_do").alias("n_dropoffs"),
        )
    )


AIRPORT_TRIPS_DAILY_SQL = """
WITH a AS (SELECT DISTINCT LocationID FROM taxi_zones WHERE service_zone = 'Airports')
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       count(*) FILTER (WHERE PULocationID IN (SELECT LocationID FROM a)) AS n_pickups,
       count(*) FILTER (WHERE DOLocationID IN (SELECT LocationID FROM a)) AS n_dropoffs
FROM yellow_trips
WHERE PULocationID IN (SELECT LocationID FROM a) OR DOLocationID IN (SELECT LocationID FROM a)
GROUP BY 1
"""


def congestion_surcharge_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Congestion surcharge counts and amount per file month."""
    c = F.col("congestion_surcharge")
    return (
        yellow(spark, tables_dir)
        .groupBy(file_month().alias("file_month"))
        .agg(
            F.count_if(c > 0).alias("n_charged"),
            F.count_if(c == 0).alias("n_not_charged"),
            F.count_if(c < 0).alias("n_negative"),
            F.count_if(c.isNull()).alias("n_unknown"),
            F.coalesce(F.sum(c), F.lit(0.0)).alias("amount"),
        )
    )


CONGESTION_SURCHARGE_BY_MONTH_SQL = """
SELECT regexp_extract(source_file, '(\\d{4}-\\d{2})[^/]*$', 1) AS file_month,
       count(*) FILTER (WHERE congestion_surcharge > 0) AS n_charged,
       count(*) FILTER (WHERE congestion_surcharge = 0) AS n_not_charged,
       count(*) FILTER (WHERE congestion_surcharge < 0) AS n_negative,
       count(*) FILTER (WHERE congestion_surcharge IS NULL) AS n_unknown,
       coalesce(sum(congestion_surcharge), 0.0) AS amount
FROM yellow_trips GROUP BY 1
"""


def rolling_7day_zone_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup zone and date: the day's trips and the trips of the 7 days ending then.

    The range window runs over daily counts (one row per zone and date), so
    calendar days without trips count as zero and no zone's trips are
    gathered in one task.
    """
    daily = (
        yellow(spark, tables_dir)
        .groupBy("PULocationID", pickup_date().alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("n_day"))
        .withColumn("_d", F.unix_date("pickup_date"))
    )
    w = Window.partitionBy("PULocationID").orderBy("_d").rangeBetween(-6, 0)
    return daily.withColumn("n_7day", F.sum("n_day").over(w)).drop("_d")


ROLLING_7DAY_ZONE_TRIPS_SQL = """
WITH d AS (SELECT PULocationID, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS n_day
           FROM yellow_trips GROUP BY 1, 2)
SELECT a.PULocationID, a.pickup_date, a.n_day, sum(b.n_day) AS n_7day
FROM d a JOIN d b ON a.PULocationID = b.PULocationID
  AND b.pickup_date BETWEEN a.pickup_date - INTERVAL 6 DAY AND a.pickup_date
GROUP BY 1, 2, 3
"""


def top_fares_per_zone_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three highest-fare records per pickup zone and date."""
    t = yellow(spark, tables_dir).select(
        "PULocationID", pickup_date().alias("pickup_date"), "source_file", "file_row", "fare_amount"
    )
    top = top_k_per_group(
        t,
        ["PULocationID", "pickup_date"],
        [F.col("fare_amount").desc(), F.col("source_file"), F.col("file_row")],
        3,
        "fare_rank",
    )
    return top.select("PULocationID", "pickup_date", "fare_rank", "source_file", "file_row", "fare_amount")


TOP_FARES_PER_ZONE_DAY_SQL = """
SELECT PULocationID, pickup_date, CAST(fare_rank AS INTEGER) AS fare_rank, source_file, file_row, fare_amount
FROM (SELECT PULocationID, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, source_file, file_row,
             fare_amount,
             row_number() OVER (PARTITION BY PULocationID, CAST(tpep_pickup_datetime AS DATE)
                                ORDER BY fare_amount DESC, source_file, file_row) AS fare_rank
      FROM yellow_trips) WHERE fare_rank <= 3
"""


def yellow_green_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily yellow and green record counts side by side, zero where a service has none."""
    y = yellow(spark, tables_dir).groupBy(pickup_date().alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("n_yellow")
    )
    g = green(spark, tables_dir).groupBy(pickup_date("lpep_pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("n_green")
    )
    return y.join(g, "pickup_date", "full").select(
        "pickup_date",
        F.coalesce("n_yellow", F.lit(0)).alias("n_yellow"),
        F.coalesce("n_green", F.lit(0)).alias("n_green"),
    )


YELLOW_GREEN_DAILY_COUNTS_SQL = """
WITH y AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS d, count(*) AS n FROM yellow_trips GROUP BY 1),
     g AS (SELECT CAST(lpep_pickup_datetime AS DATE) AS d, count(*) AS n FROM green_trips GROUP BY 1)
SELECT coalesce(y.d, g.d) AS pickup_date, coalesce(y.n, 0) AS n_yellow, coalesce(g.n, 0) AS n_green
FROM y FULL OUTER JOIN g ON y.d = g.d
"""


def revenue_rollup_borough_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by pickup borough and zone with borough subtotals and a grand total."""
    per_zone = (
        yellow(spark, tables_dir)
        .groupBy("PULocationID")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("r"))
    )
    names = zones(spark, tables_dir).select(
        F.col("LocationID").alias("PULocationID"), F.col("Borough").alias("borough"), F.col("Zone").alias("zone")
    )
    joined = per_zone.join(sized_broadcast(names), "PULocationID", "left")
    gid = F.grouping_id("borough", "zone")
    return (
        joined.rollup("borough", "zone")
        .agg(gid.alias("_g"), F.sum("n").alias("n_trips"), F.sum("r").alias("revenue"))
        .select(
            F.when(F.col("_g") == 0, 2).when(F.col("_g") == 1, 1).otherwise(0).alias("level"),
            "borough",
            "zone",
            "n_trips",
            "revenue",
        )
    )


REVENUE_ROLLUP_BOROUGH_ZONE_SQL = """
SELECT CAST(CASE grouping(z.Borough, z.Zone) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
       z.Borough AS borough, z.Zone AS zone, count(*) AS n_trips, sum(t.total_amount) AS revenue
FROM yellow_trips t LEFT JOIN taxi_zones z ON z.LocationID = t.PULocationID
GROUP BY ROLLUP (z.Borough, z.Zone)
"""


def passenger_count_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per passenger count (NULL its own row) and their share."""
    counts = yellow(spark, tables_dir).groupBy("passenger_count").agg(F.count(F.lit(1)).alias("n_trips"))
    # The window runs over the handful of distinct passenger counts only.
    return counts.withColumn("share", F.col("n_trips") / F.sum("n_trips").over(Window.partitionBy()))


PASSENGER_COUNT_DISTRIBUTION_SQL = """
SELECT passenger_count, count(*) AS n_trips, count(*) / sum(count(*)) OVER () AS share
FROM yellow_trips GROUP BY 1
"""


def store_and_fwd_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor: records, stored-and-forwarded records, NULL flags and the stored share."""
    flag = F.col("store_and_fwd_flag")
    return (
        yellow(spark, tables_dir)
        .groupBy("VendorID")
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.count_if(flag == "Y").alias("n_stored"),
            F.count_if(flag.isNull()).alias("n_flag_null"),
            F.count(flag).alias("_n_flag"),
        )
        .withColumn(
            "share_stored",
            F.when(F.col("_n_flag") > 0, F.col("n_stored") / F.col("_n_flag")),
        )
        .drop("_n_flag")
    )


STORE_AND_FWD_SHARE_SQL = """
SELECT VendorID, count(*) AS n_trips, count(*) FILTER (WHERE store_and_fwd_flag = 'Y') AS n_stored,
       count(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS n_flag_null,
       CASE WHEN count(store_and_fwd_flag) > 0
            THEN (count(*) FILTER (WHERE store_and_fwd_flag = 'Y')) / count(store_and_fwd_flag) END
         AS share_stored
FROM yellow_trips GROUP BY 1
"""


def approx_distinct_routes(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact records and a HyperLogLog++ estimate of distinct zone pairs per pickup month."""
    return (
        yellow(spark, tables_dir)
        .groupBy(pickup_month().alias("pickup_month"))
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.approx_count_distinct(F.struct("PULocationID", "DOLocationID"), rsd).alias("approx_routes"),
        )
    )


def fare_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of total_amount per file month (rank error at most n/accuracy)."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        yellow(spark, tables_dir)
        .groupBy(file_month().alias("file_month"))
        .agg(F.count(F.lit(1)).alias("n_records"), q.alias("_q"))
        .select(
            "file_month",
            "n_records",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def top_routes(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent zone pairs of each file month."""
    counts = (
        yellow(spark, tables_dir)
        .groupBy(file_month().alias("file_month"), "PULocationID", "DOLocationID")
        .agg(F.count(F.lit(1)).alias("n_trips"))
    )
    top = top_k_per_group(
        counts,
        ["file_month"],
        [F.col("n_trips").desc(), F.col("PULocationID"), F.col("DOLocationID")],
        k,
        "route_rank",
    )
    return top.select("file_month", "route_rank", "PULocationID", "DOLocationID", "n_trips")


TOP_ROUTES_SQL = """
SELECT file_month, CAST(route_rank AS INTEGER) AS route_rank, PULocationID, DOLocationID, n_trips FROM (
  SELECT *, row_number() OVER (PARTITION BY file_month ORDER BY n_trips DESC, PULocationID, DOLocationID)
              AS route_rank
  FROM (SELECT regexp_extract(source_file, '(\\d{4}-\\d{2})[^/]*$', 1) AS file_month, PULocationID,
               DOLocationID, count(*) AS n_trips
        FROM yellow_trips GROUP BY 1, 2, 3)) WHERE route_rank <= 20
"""


def sample_trips_by_month(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A Bernoulli sample of trip records, reproducible by seed.

    Each record is kept when a seeded 64-bit hash of its file and row falls
    below ``fraction`` of the hash range, so the sample does not depend on
    partitioning or task order, and a different seed draws a different one.
    """
    t = yellow(spark, tables_dir)
    u = F.xxhash64(F.lit(int(seed)), "source_file", "file_row").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(
        float(2**63)
    )
    return t.where(u < F.lit(float(fraction)))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs and exact distinct values of every yellow trip column.

    Each column is scanned on its own and counted by value before the shuffle.
    Distinct counts of all columns in one aggregate would copy every row once
    for each column.
    """
    t = yellow(spark, tables_dir)

    def profile(name: str) -> DataFrame:
        values = t.groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        return values.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
            F.count("value").alias("n_distinct"),
        ).select(F.lit(name).alias("column_name"), "n_rows", "n_null", "n_distinct")

    return reduce(DataFrame.unionByName, [profile(name) for name in t.columns])


def union_taxi_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow and green records in one table, bound by column name."""
    y = (
        yellow(spark, tables_dir)
        .withColumnsRenamed({"tpep_pickup_datetime": "pickup_datetime", "tpep_dropoff_datetime": "dropoff_datetime"})
        .withColumn("service", F.lit("yellow"))
    )
    g = (
        green(spark, tables_dir)
        .withColumnsRenamed({"lpep_pickup_datetime": "pickup_datetime", "lpep_dropoff_datetime": "dropoff_datetime"})
        .withColumn("service", F.lit("green"))
    )
    cols = [
        "service", "source_file", "file_row", "VendorID", "pickup_datetime", "dropoff_datetime",
        "passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID",
        "DOLocationID", "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
        "ehail_fee", "improvement_surcharge", "total_amount", "trip_type", "congestion_surcharge",
    ]
    return y.unionByName(g, allowMissingColumns=True).select(*cols)


UNION_TAXI_SERVICES_SQL = """
SELECT 'yellow' AS service, source_file, file_row, VendorID, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, passenger_count, trip_distance, RatecodeID,
       store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, CAST(NULL AS DOUBLE) AS ehail_fee, improvement_surcharge, total_amount,
       CAST(NULL AS BIGINT) AS trip_type, congestion_surcharge
FROM yellow_trips
UNION ALL
SELECT 'green', source_file, file_row, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime,
       passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
       payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
       improvement_surcharge, total_amount, trip_type, congestion_surcharge
FROM green_trips
"""


def out_of_month_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip file: records picked up before, within and after the month it is named for."""
    y = yellow(spark, tables_dir).select("source_file", F.col("tpep_pickup_datetime").alias("pickup"))
    g = green(spark, tables_dir).select("source_file", F.col("lpep_pickup_datetime").alias("pickup"))
    per_day = (
        y.unionByName(g)
        .groupBy("source_file", F.to_date("pickup").alias("d"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    year, month = file_year_month()
    start = F.make_date(year, month, F.lit(1))
    nxt = F.add_months(start, 1)
    return (
        per_day.withColumn("file_year", year)
        .withColumn("file_month", month)
        .groupBy("source_file", "file_year", "file_month")
        .agg(
            F.sum("n").alias("n_rows"),
            F.coalesce(F.sum(F.when(F.col("d") < start, F.col("n"))), F.lit(0)).alias("n_earlier"),
            F.coalesce(F.sum(F.when((F.col("d") >= start) & (F.col("d") < nxt), F.col("n"))), F.lit(0)).alias(
                "n_in_month"
            ),
            F.coalesce(F.sum(F.when(F.col("d") >= nxt, F.col("n"))), F.lit(0)).alias("n_later"),
        )
    )


OUT_OF_MONTH_ROWS_SQL = """
WITH t AS (
  SELECT source_file, tpep_pickup_datetime AS p FROM yellow_trips
  UNION ALL SELECT source_file, lpep_pickup_datetime FROM green_trips),
m AS (
  SELECT source_file, p,
         CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})[^/]*$', 1) AS INTEGER) AS y,
         CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})[^/]*$', 2) AS INTEGER) AS mo
  FROM t)
SELECT source_file, y AS file_year, mo AS file_month, count(*) AS n_rows,
       count(*) FILTER (WHERE p < make_timestamp(y, mo, 1, 0, 0, 0)) AS n_earlier,
       count(*) FILTER (WHERE p >= make_timestamp(y, mo, 1, 0, 0, 0)
                          AND p < make_timestamp(y, mo, 1, 0, 0, 0) + INTERVAL 1 MONTH) AS n_in_month,
       count(*) FILTER (WHERE p >= make_timestamp(y, mo, 1, 0, 0, 0) + INTERVAL 1 MONTH) AS n_later
FROM m GROUP BY 1, 2, 3
"""


def unknown_zone_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per service, role and location for locations missing from the lookup."""
    def roles(df: DataFrame, service: str) -> DataFrame:
        counts = df.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("n"))
        return counts.select(
            F.lit(service).alias("service"),
            F.explode(
                F.array(
                    F.struct(F.lit("pickup").alias("role"), F.col("PULocationID").alias("location_id"), "n"),
                    F.struct(F.lit("dropoff").alias("role"), F.col("DOLocationID").alias("location_id"), "n"),
                )
            ).alias("x"),
        ).select("service", "x.role", "x.location_id", "x.n")

    per_loc = roles(yellow(spark, tables_dir), "yellow").unionByName(roles(green(spark, tables_dir), "green"))
    known = zones(spark, tables_dir).select(F.col("LocationID").alias("location_id"))
    return (
        per_loc.join(sized_broadcast(known), "location_id", "left_anti")
        .groupBy("service", "role", "location_id")
        .agg(F.sum("n").alias("n_trips"))
    )


UNKNOWN_ZONE_TRIPS_SQL = """
WITH r AS (
  SELECT 'yellow' AS service, 'pickup' AS role, PULocationID AS location_id FROM yellow_trips
  UNION ALL SELECT 'yellow', 'dropoff', DOLocationID FROM yellow_trips
  UNION ALL SELECT 'green', 'pickup', PULocationID FROM green_trips
  UNION ALL SELECT 'green', 'dropoff', DOLocationID FROM green_trips)
SELECT service, role, location_id, count(*) AS n_trips FROM r
WHERE location_id IS NULL OR location_id NOT IN (SELECT LocationID FROM taxi_zones)
GROUP BY 1, 2, 3
"""


def flag_trip_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip record with the data problems it shows, none dropped."""
    t = yellow(spark, tables_dir)
    known = sized_broadcast(zones(spark, tables_dir).select("LocationID").distinct())
    pu = known.select(F.col("LocationID").alias("PULocationID"), F.lit(True).alias("_pu_known"))
    do = known.select(F.col("LocationID").alias("DOLocationID"), F.lit(True).alias("_do_known"))
    year, month = file_year_month()
    money = [F.col(c) < 0 for c in (
        "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
        "improvement_surcharge", "total_amount", "congestion_surcharge",
    )]
    negative = money[0]
    for m in money[1:]:
        negative = negative | m
    parts = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
             "congestion_surcharge"]
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in parts[1:]), F.coalesce(F.col(parts[0]), F.lit(0.0)))
    return (
        t.join(pu, "PULocationID", "left")
        .join(do, "DOLocationID", "left")
        .select(
            "source_file",
            "file_row",
            F.col("VendorID").isNull().alias("no_info"),
            (F.col("tpep_dropoff_datetime") < F.col("tpep_pickup_datetime")).alias("dropoff_before_pickup"),
            (
                (F.year("tpep_pickup_datetime") != year) | (F.month("tpep_pickup_datetime") != month)
            ).alias("outside_file_month"),
            F.coalesce(negative, F.lit(False)).alias("negative_amount"),
            (F.abs(F.col("total_amount") - total) > 0.005).alias("total_mismatch"),
            (F.col("trip_distance") == 0).alias("zero_distance"),
            (F.col("_pu_known").isNull() | F.col("_do_known").isNull()).alias("unknown_zone"),
        )
    )


FLAG_TRIP_ANOMALIES_SQL = """
SELECT source_file, file_row, VendorID IS NULL AS no_info,
       tpep_dropoff_datetime < tpep_pickup_datetime AS dropoff_before_pickup,
       (year(tpep_pickup_datetime) <> CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})[^/]*$', 1) AS INTEGER)
        OR month(tpep_pickup_datetime) <> CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})[^/]*$', 2) AS INTEGER))
         AS outside_file_month,
       coalesce(fare_amount < 0 OR extra < 0 OR mta_tax < 0 OR tip_amount < 0 OR tolls_amount < 0
                OR improvement_surcharge < 0 OR total_amount < 0 OR congestion_surcharge < 0, false)
         AS negative_amount,
       abs(total_amount - (coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0)
           + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0)
           + coalesce(congestion_surcharge, 0))) > 0.005 AS total_mismatch,
       trip_distance = 0 AS zero_distance,
       (PULocationID NOT IN (SELECT LocationID FROM taxi_zones)
        OR DOLocationID NOT IN (SELECT LocationID FROM taxi_zones)) AS unknown_zone
FROM yellow_trips
"""


def enriched_trips(trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Trip records with pickup and dropoff borough and zone names (lookup tokens as NULL).

    The lookup is broadcast after a size check; the hot pickup zone is a
    plain hash probe, so it never concentrates in one task.
    """
    names = sized_broadcast(
        zone_lookup.select("LocationID", lookup_text("Borough").alias("b"), lookup_text("Zone").alias("z"))
    )
    pu = names.select(F.col("LocationID").alias("PULocationID"), F.col("b").alias("pu_borough"), F.col("z").alias("pu_zone"))
    do = names.select(F.col("LocationID").alias("DOLocationID"), F.col("b").alias("do_borough"), F.col("z").alias("do_zone"))
    return (
        trips.select("source_file", "file_row", "PULocationID", "DOLocationID")
        .join(pu, "PULocationID", "left")
        .join(do, "DOLocationID", "left")
        .select("source_file", "file_row", "PULocationID", "pu_borough", "pu_zone", "DOLocationID", "do_borough", "do_zone")
    )


def enrich_trips_with_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip record with zone names, written as a table in the work folder and read back."""
    return save_table(enriched_trips(yellow(spark, tables_dir), zones(spark, tables_dir)), "enriched-trips")


_TOKENS_SQL = (
    "('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
    "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"
)

ENRICH_TRIPS_WITH_ZONES_SQL = f"""
WITH z AS (
  SELECT LocationID, CASE WHEN Borough IN {_TOKENS_SQL} THEN NULL ELSE Borough END AS b,
         CASE WHEN Zone IN {_TOKENS_SQL} THEN NULL ELSE Zone END AS zn
  FROM taxi_zones)
SELECT t.source_file, t.file_row, t.PULocationID, p.b AS pu_borough, p.zn AS pu_zone,
       t.DOLocationID, d.b AS do_borough, d.zn AS do_zone
FROM yellow_trips t LEFT JOIN z p ON p.LocationID = t.PULocationID
LEFT JOIN z d ON d.LocationID = t.DOLocationID
"""


def deduplicated_trips(trips: DataFrame) -> DataFrame:
    """One row per group of repeated trip records, with the copy count and the first copy's place.

    Records repeat when all 18 trip columns are equal (NULL equal to NULL,
    -0.0 equal to 0.0, as grouping keys compare).
    """
    return first_copies(trips, YELLOW_COLUMNS)


def dedupe_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated trips, written as a table in the work folder and read back."""
    return save_table(deduplicated_trips(yellow(spark, tables_dir)), "deduplicated-trips")


DEDUPE_TRIPS_SQL = """
SELECT min_by(source_file, (source_file, file_row)) AS source_file,
       min_by(file_row, (source_file, file_row)) AS file_row, count(*) AS n_copies,
       VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
       store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge
FROM yellow_trips
GROUP BY ALL
"""


def zone_lookup_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup rows with missing-value tokens, untidy white space or clashing names."""
    from cartload.functions.nulls import NA_TOKENS

    z = zones(spark, tables_dir)
    text = ["Borough", "Zone", "service_zone"]
    token = F.lit(False)
    untidy = F.lit(False)
    for c in text:
        token = token | F.coalesce(F.col(c).isin(list(NA_TOKENS)), F.lit(False))
        untidy = untidy | F.coalesce(F.col(c).rlike(r"^\s|\s$|\s\s"), F.lit(False))
    norm = F.lower(F.regexp_replace(F.regexp_replace(F.col("Zone"), r"^\s+|\s+$", ""), r"\s+", " "))
    clash = F.count(F.lit(1)).over(Window.partitionBy("_norm")) > 1
    flagged = z.withColumn("_norm", norm).select(
        "LocationID",
        token.alias("missing_token"),
        untidy.alias("untidy_space"),
        (F.col("_norm").isNotNull() & clash).alias("duplicate_name"),
    )
    return flagged.select(
        "LocationID",
        F.explode(
            F.filter(
                F.array(
                    F.when(F.col("missing_token"), F.lit("missing_token")),
                    F.when(F.col("untidy_space"), F.lit("untidy_space")),
                    F.when(F.col("duplicate_name"), F.lit("duplicate_name")),
                ),
                lambda x: x.isNotNull(),
            )
        ).alias("issue"),
    )


ZONE_LOOKUP_ISSUES_SQL = f"""
WITH n AS (SELECT *, lower(regexp_replace(regexp_replace(Zone, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS nz
           FROM taxi_zones),
c AS (SELECT nz FROM n GROUP BY nz HAVING count(*) > 1)
SELECT LocationID, 'missing_token' AS issue FROM taxi_zones
WHERE Borough IN {_TOKENS_SQL} OR Zone IN {_TOKENS_SQL} OR service_zone IN {_TOKENS_SQL}
UNION ALL
SELECT LocationID, 'untidy_space' FROM taxi_zones
WHERE regexp_matches(Borough, '^\\s|\\s$|\\s\\s') OR regexp_matches(Zone, '^\\s|\\s$|\\s\\s')
   OR regexp_matches(service_zone, '^\\s|\\s$|\\s\\s')
UNION ALL
SELECT LocationID, 'duplicate_name' FROM n WHERE nz IN (SELECT nz FROM c)
"""


def file_duplicate_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip file of either service: records, distinct records and repeated copies.

    A record repeats another of the same file when every trip column is
    equal (NULL equal to NULL, -0.0 equal to 0.0). A load-quality check that
    shows where deduplication matters, computed with one aggregation per
    service: copies are counted per (file, record) first, then summed per file.
    """
    def per_file(df: DataFrame, service: str) -> DataFrame:
        cols = [c for c in df.columns if c not in ("source_file", "file_row")]
        copies = df.groupBy("source_file", *cols).agg(F.count(F.lit(1)).alias("_c"))
        return copies.groupBy("source_file").agg(
            F.sum("_c").alias("n_records"),
            F.count(F.lit(1)).alias("n_distinct"),
        ).select(
            F.lit(service).alias("service"),
            "source_file",
            "n_records",
            "n_distinct",
            (F.col("n_records") - F.col("n_distinct")).alias("n_repeated"),
        )

    return per_file(yellow(spark, tables_dir), "yellow").unionByName(per_file(green(spark, tables_dir), "green"))


FILE_DUPLICATE_RATES_SQL = """
WITH y AS (SELECT source_file, count(*) AS c FROM yellow_trips
           GROUP BY source_file, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
                    trip_distance + 0.0, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
                    payment_type, fare_amount + 0.0, extra + 0.0, mta_tax + 0.0, tip_amount + 0.0,
                    tolls_amount + 0.0, improvement_surcharge + 0.0, total_amount + 0.0,
                    congestion_surcharge + 0.0),
g AS (SELECT source_file, count(*) AS c FROM green_trips
      GROUP BY source_file, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag,
               RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance + 0.0,
               fare_amount + 0.0, extra + 0.0, mta_tax + 0.0, tip_amount + 0.0, tolls_amount + 0.0,
               ehail_fee + 0.0, improvement_surcharge + 0.0, total_amount + 0.0, payment_type, trip_type,
               congestion_surcharge + 0.0)
SELECT 'yellow' AS service, source_file, sum(c) AS n_records, count(*) AS n_distinct,
       sum(c) - count(*) AS n_repeated FROM y GROUP BY source_file
UNION ALL
SELECT 'green', source_file, sum(c), count(*), sum(c) - count(*) FROM g GROUP BY source_file
"""
