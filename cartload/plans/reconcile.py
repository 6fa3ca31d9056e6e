"""Reconcile monthly loads against their source files."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.plans.jobs import backfill_months
from cartload.session import save_table, work_path
from cartload.sinks.tables import Target, load_table, read_table
from cartload.sources.csv import list_files, literal_path
from cartload.sources.months import file_month, scan_months


def source_month_stats(spark: SparkSession, month_root: str) -> DataFrame:
    """Rows, total_amount sum and NULL-vendor rows per file month, read independently.

    Uses Spark's own CSV reader (header per file, columns by position), a
    second reading of the sources that shares no code with the loader.
    """
    paths = list_files(spark, month_root, name_glob="yellow_tripdata_*.csv.gz")
    raw = spark.read.option("header", "true").csv([literal_path(p) for p in paths])
    per_file = raw.groupBy(F.col("_metadata.file_path").alias("_file")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("total_amount").cast("double")).alias("t"),
        F.count_if(F.col("VendorID").isNull()).alias("v"),
    )
    year, month = file_month("_file")
    return per_file.groupBy(year.alias("file_year"), month.alias("file_month")).agg(
        F.sum("n").alias("source_rows"), F.sum("t").alias("source_total"), F.sum("v").alias("source_nulls")
    )


def reconcile_backfill(
    spark: SparkSession,
    month_root: str,
    months: Iterable[tuple[int, int]],
    target: Target,
    reload: tuple[int, int],
    tolerance: float = 1e-6,
) -> DataFrame:
    """Reload one month of a backfilled table, then compare each month with its source files.

    ``rows_before`` is what the table held of a month just before the reload.
    All loaded figures come from the table itself.
    """
    month = ["file_year", "file_month"]
    table = read_table(spark, target)
    before = save_table(table.groupBy(month).agg(F.count(F.lit(1)).alias("rows_before")), "rows-before")
    loaded = backfill_months(spark, month_root, [reload], target).groupBy(month).agg(
        F.count(F.lit(1)).alias("loaded_rows"), F.sum("total_amount").alias("loaded_total")
    )
    wanted = spark.createDataFrame(list(months), "file_year int, file_month int")  # one row per month
    out = wanted.join(source_month_stats(spark, month_root), month, "left").join(before, month, "left")
    out = out.join(loaded, month, "left").na.fill(0, ["source_rows", "rows_before", "loaded_rows"])
    off = F.abs(F.coalesce("source_total", F.lit(0.0)) - F.coalesce("loaded_total", F.lit(0.0)))
    close = off <= tolerance * F.greatest(F.lit(1.0), F.abs("source_total"))
    return out.select(
        *month, "source_rows", "rows_before", "loaded_rows", "source_total", "loaded_total",
        ((F.col("source_rows") == F.col("loaded_rows")) & close).alias("matches"),
    )


def reconcile_months(
    spark: SparkSession,
    month_root: str,
    months: Iterable[tuple[int, int]],
    target_for: Callable[[int, int], Target],
    tolerance: float = 1e-6,
) -> DataFrame:
    """Load each month into its own target, then compare counts and totals with the sources.

    The months are read and typed in one scan, written once to the work
    folder, and each month's target is filled from that copy.
    """
    months = list(months)
    path = work_path(spark, "months")
    scan_months(spark, month_root, months).write.partitionBy("file_year", "file_month").parquet(path)
    typed = spark.read.parquet(path)
    loaded = None
    for year, month in months:
        target = target_for(year, month)
        rows = typed.where((F.col("file_year") == year) & (F.col("file_month") == month))
        load_table(rows.drop("file_year", "file_month"), target)
        stats = read_table(spark, target).agg(
            F.lit(int(year)).alias("file_year"),
            F.lit(int(month)).alias("file_month"),
            F.count(F.lit(1)).alias("loaded_rows"),
            F.sum("total_amount").alias("loaded_total"),
            F.count_if(F.col("VendorID").isNull()).alias("loaded_nulls"),
        )
        loaded = stats if loaded is None else loaded.unionByName(stats)
    src = source_month_stats(spark, month_root)
    out = loaded.join(src, ["file_year", "file_month"], "left")
    close = F.abs(F.col("source_total") - F.col("loaded_total")) <= F.lit(tolerance) * F.greatest(
        F.lit(1.0), F.abs(F.col("source_total"))
    )
    return out.select(
        "file_year",
        "file_month",
        "source_rows",
        "loaded_rows",
        "source_total",
        "loaded_total",
        "source_nulls",
        "loaded_nulls",
        F.coalesce(
            (F.col("source_rows") == F.col("loaded_rows"))
            & (F.col("source_nulls") == F.col("loaded_nulls"))
            & close,
            F.lit(False),
        ).alias("matches"),
    )

