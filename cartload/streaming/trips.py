"""Streaming jobs over trip records arriving as files.

Every job runs with an available-now trigger and a checkpoint, so it can be
stopped and restarted at any point: files already committed are never read
again, and each micro-batch writes exactly once (see ``batches``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.schemas import YELLOW_COLUMNS
from cartload.streaming.batches import read_batches, run_to_end, write_batch

MAX_FILES = 256  # files that one micro-batch takes in

YELLOW_SCHEMA = (
    "source_file string, file_row bigint, VendorID bigint, tpep_pickup_datetime timestamp_ntz, "
    "tpep_dropoff_datetime timestamp_ntz, passenger_count bigint, trip_distance double, RatecodeID bigint, "
    "store_and_fwd_flag string, PULocationID bigint, DOLocationID bigint, payment_type bigint, "
    "fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double, "
    "improvement_surcharge double, total_amount double, congestion_surcharge double"
)


def trip_stream(spark: SparkSession, folder: str, schema: str = YELLOW_SCHEMA, max_files: int = MAX_FILES) -> DataFrame:
    """Trip records of Parquet files arriving anywhere below ``folder``, oldest first, so many files at once."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def _start(stream: DataFrame, checkpoint: str, fn, mode: str = "append"):
    return lambda: (
        stream.writeStream.outputMode(mode)
        .foreachBatch(fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# --------------------------------------------------------------- windows


def window_counts(
    spark: SparkSession, source: str, out: str, checkpoint: str, minutes: int = 15, max_files: int = MAX_FILES
) -> None:
    """Count pickups and revenue per zone in fixed windows of pickup time.

    Each micro-batch is pre-aggregated and written as its own partition; no
    watermark is used, so a record arriving however late still counts.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        part = df.groupBy("PULocationID", F.window("tpep_pickup_datetime", f"{minutes} minutes").start.alias("window_start")).agg(
            F.count(F.lit(1)).alias("n_trips"), F.sum("total_amount").alias("revenue")
        )
        write_batch(part, out, batch_id)

    run_to_end(_start(trip_stream(spark, source, max_files=max_files), checkpoint, batch))


def window_counts_table(spark: SparkSession, out: str) -> DataFrame:
    """The windowed counts: per-batch partials summed per (zone, window)."""
    parts = read_batches(spark, out, "PULocationID bigint, window_start timestamp_ntz, n_trips bigint, revenue double")
    return parts.groupBy("PULocationID", "window_start").agg(
        F.sum("n_trips").alias("n_trips"), F.sum("revenue").alias("revenue")
    )


# --------------------------------------------------------------- dedupe


def dedupe_stream(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int = MAX_FILES
) -> None:
    """Append the first record of each group of repeated records, once.

    Records repeat when the 18 trip columns are equal (NULL equal to NULL,
    -0.0 equal to 0.0). Spark's state store keeps, for every group, when it
    was first and last seen; within a micro-batch, the smallest file and row
    come first. A group whose two times are equal is new in this batch. The
    time of a batch is part of its checkpoint, so a replay decides alike, and
    the work of a batch does not grow with what earlier ones wrote.
    """
    groups = (
        trip_stream(spark, source, max_files=max_files)
        .withColumn("seen", F.current_timestamp())
        .groupBy(*YELLOW_COLUMNS)
        .agg(
            F.min(F.struct("seen", "source_file", "file_row")).alias("first"),
            F.max("seen").alias("last_seen"),
        )
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        fresh = df.where(F.col("first.seen") == F.col("last_seen"))
        write_batch(fresh.select("first.source_file", "first.file_row", *YELLOW_COLUMNS), out, batch_id)

    run_to_end(_start(groups, checkpoint, batch, "update"))


# --------------------------------------------------------------- running totals


def running_zone_revenue(
    spark: SparkSession, sources: dict[str, tuple[str, str, str]], out: str, checkpoint: str
) -> None:
    """Running trips, revenue and latest pickup per (service, pickup zone).

    ``sources`` maps a service name to (folder, schema, pickup column). The
    streams are unioned and aggregated with Spark's state store in update
    mode; every batch upserts the changed zones by writing them into its
    own partition, and the table view keeps each zone's latest row.
    """
    streams = [
        trip_stream(spark, folder, schema).select(
            F.lit(service).alias("service"), "PULocationID", "total_amount", F.col(pickup).alias("pickup")
        )
        for service, (folder, schema, pickup) in sources.items()
    ]
    union = streams[0]
    for s in streams[1:]:
        union = union.unionByName(s)
    totals = union.groupBy("service", "PULocationID").agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum("total_amount").alias("revenue"), F.max("pickup").alias("last_pickup")
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df, out, batch_id)

    run_to_end(_start(totals, checkpoint, batch, "update"))


def running_zone_revenue_table(spark: SparkSession, out: str) -> DataFrame:
    """Each (service, zone) with the row of its latest batch."""
    df = spark.read.parquet(out)
    latest = df.groupBy("service", "PULocationID").agg(
        F.max_by(F.struct("n_trips", "revenue", "last_pickup"), "batch_id").alias("_r")
    )
    return latest.select("service", "PULocationID", "_r.n_trips", "_r.revenue", "_r.last_pickup")


# --------------------------------------------------------------- daily parquet


def daily_parquet(spark: SparkSession, source: str, out: str, checkpoint: str) -> None:
    """Write streamed records into Parquet partitioned by pickup date.

    Spark's file sink commits each batch in its metadata log, so every
    record lands once across restarts; readers of ``out`` see only
    committed files.
    """
    stream = trip_stream(spark, source).withColumn("pickup_date", F.to_date("tpep_pickup_datetime"))
    run_to_end(
        lambda: stream.writeStream.format("parquet")
        .partitionBy("pickup_date")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
