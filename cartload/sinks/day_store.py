"""A table of trips partitioned by day, to which every load is added exactly once.

The store is a folder with two Parquet tables:

* ``data``: the rows, in one folder per run and day;
* ``log``: one row per finished run, written last.

A run is one attempt to add a load, or one compaction. Readers take only runs
that are in the log, so they see a load's rows all at once or not at all. What a
stopped run or a repeated task left behind is never read. A load that is in the log
adds nothing when it is sent again. Different loads may be added at the same time;
one load must not be sent from two places at once, and only one compaction may run.

Compacting a day writes its rows anew as a run of its own, whose log row names the runs
that it stands for. The old files are no longer read. They are kept, as another
reader may still have them open.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartload.session import read_if_there, save_table, sized_broadcast
from cartload.sinks.tables import counted

MOST_ROWS = 1_000_000  # in a file after compaction

_LOG = "load_id string, run string, n_rows bigint, replaces array<string>, days array<date>"


def finished_loads(spark: SparkSession, store: str) -> DataFrame:
    """``(load_id, n_rows)`` of every load in the store."""
    return _log(spark, store).where(F.col("load_id").isNotNull()).select("load_id", "n_rows")


def _log(spark: SparkSession, store: str) -> DataFrame:
    return read_if_there(spark, f"{store}/log", _LOG)


def _finish(spark: SparkSession, store: str, entry: tuple) -> None:
    # One row makes one file, which appears under its name only when it is complete.
    spark.createDataFrame([entry], _LOG).coalesce(1).write.mode("append").parquet(f"{store}/log")


def append_load(rows: DataFrame, load_id: str, store: str, day: str) -> int:
    """Add a load's rows, partitioned by the date column ``day``; returns how many were added.

    A load that is in the store already adds none, whatever its rows are now.
    """
    spark = rows.sparkSession
    if finished_loads(spark, store).where(F.col("load_id") == load_id).take(1):
        return 0
    run = uuid.uuid4().hex
    dealt = rows.hint("rebalance", F.col(day))
    n_rows = counted(dealt, lambda out: out.write.partitionBy(day).parquet(f"{store}/data/run={run}"))
    _finish(spark, store, (load_id, run, n_rows, [], []))
    return n_rows


def _current(spark: SparkSession, store: str, day: str) -> DataFrame:
    """The rows that count, with their run, file and place in the file."""
    log = _log(spark, store)
    if not log.where("n_rows > 0").take(1):
        raise ValueError(f"no rows in {store}")
    replaced = log.select(F.explode("replaces").alias("run"), "days").select("run", F.explode("days").alias(day)).distinct()
    data = spark.read.option("basePath", f"{store}/data").parquet(f"{store}/data")
    places = {
        "_file": F.col("_metadata.file_path"),
        "_place": F.col("_metadata.row_index"),
        day: F.col(day).cast("date"),  # if all days are null, their type is lost
    }
    rows = data.withColumns(places).join(sized_broadcast(log.select("run")), "run", "left_semi")
    replaced = sized_broadcast(replaced.toDF("_run", "_day"))
    return rows.join(replaced, (F.col("run") == F.col("_run")) & F.col(day).eqNullSafe(F.col("_day")), "left_anti")


def read_store(spark: SparkSession, store: str, day: str, file_column: str | None = None) -> DataFrame:
    """All rows of finished loads; ``file_column`` names a further column for the file that holds each."""
    rows = _current(spark, store, day)
    if file_column:
        rows = rows.withColumn(file_column, F.col("_file"))
    return rows.drop("run", "_file", "_place")


def _files(rows: DataFrame, day: str) -> DataFrame:
    """Rows of each file of each day."""
    return rows.groupBy(day, "run", "_file").agg(F.count(F.lit(1)).alias("n_rows"))


def compact_store(spark: SparkSession, store: str, day: str, most_rows: int = MOST_ROWS) -> DataFrame:
    """Put each day's rows into the fewest files of at most ``most_rows`` rows.

    Days that are compact already are left alone. A stop midway changes nothing.
    Returns, for each day, its rows and its number of files before and after.
    """
    rows = _current(spark, store, day)
    files = save_table(_files(rows, day), "day-files")  # written, as what is read here changes below
    needed = F.ceil(F.col("n_rows") / most_rows)
    days = files.groupBy(day).agg(
        F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("files_before"), F.max("n_rows").alias("largest")
    ).withColumn("files_after", needed)
    loose = days.where((F.col("files_before") > F.col("files_after")) | (F.col("largest") > most_rows)).select(day)
    chosen = [r[0] for r in loose.collect()]  # one value per day
    if chosen:
        # A row's place among its day's rows follows from its file and its place there, without sorting rows.
        before = Window.partitionBy(day).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
        offsets = files.join(F.broadcast(loose.toDF("_day")), F.col(day).eqNullSafe(F.col("_day")), "left_semi")
        offsets = offsets.select("_file", F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("_before"))
        part = F.floor((F.col("_place") + F.col("_before")) / most_rows)
        dealt = rows.join(sized_broadcast(offsets), "_file").withColumn("_part", part).repartition(day, "_part")
        run = uuid.uuid4().hex
        n_rows = counted(
            dealt.drop("run", "_file", "_place", "_before", "_part"),
            lambda out: out.write.partitionBy(day).option("maxRecordsPerFile", most_rows).parquet(f"{store}/data/run={run}"),
        )
        replaces = [r[0] for r in offsets.join(files, "_file").select("run").distinct().collect()]  # one value per run
        _finish(spark, store, (None, run, n_rows, replaces, chosen))
    return days.drop("largest")
