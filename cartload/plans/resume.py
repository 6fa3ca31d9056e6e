"""A backfill of months that stops at a broken file and goes on after its repair."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.plans.jobs import backfill_months
from cartload.schemas import YELLOW_TYPE_MAP
from cartload.session import read_if_there
from cartload.sinks.tables import Target, is_bad_input, table_exists

_LOG = "file_year int, file_month int"


def finished_months(spark: SparkSession, log: str) -> set[tuple[int, int]]:
    """The months that the log folder names as loaded."""
    return {tuple(r) for r in read_if_there(spark, log, _LOG).distinct().collect()}


def resume_backfill(
    spark: SparkSession,
    root: str,
    months: Iterable[tuple[int, int]],
    target: Target,
    log: str,
    type_map: Mapping[str, str] = YELLOW_TYPE_MAP,
) -> DataFrame:
    """Load months into one table, earliest first, until one of them has a line that can't be read.

    Each loaded month is noted in the ``log`` folder, after its rows are in the table, and
    later runs skip it. Returns a row for each month that the run came to: its
    ``status`` (loaded, skipped or failed), its ``n_rows`` in the table now, and the
    ``reason`` of a failure with the file. Errors that are not the files' fault are raised.
    """
    done = finished_months(spark, log)
    reached = []
    for year, month in sorted(set(months)):
        if (year, month) in done:
            reached.append((year, month, "skipped", None))
            continue
        try:
            backfill_months(spark, root, [(year, month)], target, type_map)
        except Exception as error:
            if not is_bad_input(error):
                raise
            reached.append((year, month, "failed", str(error).splitlines()[0]))
            break
        spark.createDataFrame([(year, month)], _LOG).coalesce(1).write.mode("append").parquet(log)
        reached.append((year, month, "loaded", None))
    report = spark.createDataFrame(reached, "file_year int, file_month int, status string, reason string")
    if not table_exists(spark, target):
        return report.withColumn("n_rows", F.lit(0).cast("bigint"))
    counts = spark.table(target.ident()).groupBy("file_year", "file_month").agg(F.count(F.lit(1)).alias("n_rows"))
    return report.join(counts, ["file_year", "file_month"], "left").na.fill(0, ["n_rows"])
