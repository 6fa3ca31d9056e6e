"""Daily revenue per pickup zone, kept right while trip files are delivered again.

Deliveries arrive as a stream of ``(delivery_id, file_name, content)`` rows. Each
accepted delivery is summed up once, per day and zone; these sums are kept. When
a file is delivered again, the days and zones that its new or its replaced
records touch are added up anew from the sums, and no others. Nothing is
subtracted, so revenues don't drift. The result does not depend on how
deliveries are dealt into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartload.plans.deliveries import accepted, take_in
from cartload.session import sized_broadcast
from cartload.streaming.batches import earlier_batches, run_to_end, write_batch
from cartload.streaming.upserts import read_table, write_changes

_KEYS = ["pickup_date", "PULocationID"]
_SCHEMA = "pickup_date date, PULocationID bigint, n_trips bigint, revenue double, changed_by bigint"
_SUMS = "delivery_id bigint, pickup_date date, PULocationID bigint, n_trips bigint, revenue double"


def _sum_up(spark: SparkSession, store: str, log: DataFrame) -> DataFrame:
    """The records of the logged deliveries, summed per delivery, day and zone."""
    records = spark.read.parquet(f"{store}/records").join(
        sized_broadcast(log.select("delivery_id", "run")), ["delivery_id", "run"], "left_semi"
    )
    return records.groupBy("delivery_id", F.to_date("tpep_pickup_datetime").alias("pickup_date"), "PULocationID").agg(
        F.count(F.lit(1)).alias("n_trips"), F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("revenue")
    )


def _refreshed(sums: DataFrame, log: DataFrame, ids: DataFrame) -> DataFrame:
    """The days and zones touched by the deliveries ``ids``, added up anew."""
    in_file = Window.partitionBy("file_name").orderBy("delivery_id")
    order = log.select("delivery_id", F.lead("delivery_id").over(in_file).alias("replaced_by"))
    sums = sums.join(sized_broadcast(order), "delivery_id")
    new = sized_broadcast(ids.select(F.col("delivery_id").alias("_id")))
    pairs = order.select("delivery_id", F.explode(F.array("delivery_id", "replaced_by")).alias("_id"))
    touching = pairs.join(new, "_id", "left_semi").select("delivery_id").distinct()
    touched = sums.join(touching, "delivery_id", "left_semi").select(*[F.col(k).alias(f"_{k}") for k in _KEYS]).distinct()
    same = F.col("pickup_date").eqNullSafe(F.col("_pickup_date")) & F.col("PULocationID").eqNullSafe(F.col("_PULocationID"))
    stands = F.col("replaced_by").isNull()
    return (
        sums.join(touched, same, "left_semi")
        .groupBy(*_KEYS)
        .agg(
            F.count_if(stands).alias("_standing"),
            F.coalesce(F.sum(F.when(stands, F.col("n_trips"))), F.lit(0)).alias("n_trips"),
            F.coalesce(F.sum(F.when(stands, F.col("revenue"))), F.lit(0.0)).alias("revenue"),
            F.max(F.coalesce("replaced_by", "delivery_id")).alias("changed_by"),
        )
        .withColumn("gone", F.col("_standing") == 0)
        .drop("_standing")
    )


def refresh_zone_revenue(
    spark: SparkSession, source: str, store: str, out: str, checkpoint: str, max_files: int = 256
) -> None:
    """Take in the deliveries that arrive as Parquet files in ``source`` and refresh the table at ``out``.

    ``store`` is the delivery store of ``cartload.plans.deliveries``; the sums are kept in ``<out>_sums``.
    """
    kept_sums = f"{out.rstrip('/')}_sums"

    def batch(df: DataFrame, batch_id: int) -> None:
        s = df.sparkSession
        new = df.dropDuplicates(["delivery_id"])
        take_in(s, new, store)
        log = accepted(s, store)
        before = earlier_batches(s, kept_sums, batch_id, _SUMS)
        ids = new.select("delivery_id").join(before.select("delivery_id"), "delivery_id", "left_anti")
        write_batch(_sum_up(s, store, log.join(ids, "delivery_id", "left_semi")), kept_sums, batch_id)
        sums = earlier_batches(s, kept_sums, batch_id + 1, _SUMS)
        write_changes(_refreshed(sums, log, new), out, _SCHEMA, _KEYS, batch_id)

    stream = (
        spark.readStream.schema("delivery_id bigint, file_name string, content string")
        .option("maxFilesPerTrigger", max_files)
        .parquet(source)
    )
    run_to_end(
        lambda: stream.writeStream.foreachBatch(batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def zone_revenue_table(spark: SparkSession, out: str) -> DataFrame:
    """One row per day and zone that the trip table holds."""
    return read_table(spark, out, _SCHEMA, _KEYS)
