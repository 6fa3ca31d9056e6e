"""End-to-end load jobs: a month of trips, one file, a sample, a backfill.

Each job resolves and validates its input before touching the target, so a
bad request fails without side effects, and replaces the target with one
write (see ``cartload.sinks.tables.load_table``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.schemas import YELLOW_TYPE_MAP
from cartload.session import save_table
from cartload.sinks.tables import DEFAULT_BATCH_SIZE, Target, fit_to_table, load_table, read_table, text_columns
from cartload.sources.extension import read_by_extension
from cartload.sources.months import month_files, scan_month, scan_months, scan_parquet_months


def read_month(spark: SparkSession, root: str, year: int, month: int, type_map=YELLOW_TYPE_MAP) -> DataFrame:
    """One month of typed trips with a leading 0-based ``index``."""
    return scan_month(spark, root, year, month, type_map, with_index=True)


def _check_batch_size(chunksize: int) -> int:
    if chunksize is None or int(chunksize) < 1:
        raise ValueError(f"chunksize must be at least 1, got {chunksize}")
    return int(chunksize)


def load_month(
    spark: SparkSession,
    root: str,
    year: int,
    month: int,
    target: Target,
    chunksize: int = DEFAULT_BATCH_SIZE,
    type_map=YELLOW_TYPE_MAP,
) -> DataFrame:
    """Replace ``target`` with one month of typed trips plus ``index``.

    The month's files are found by name under ``root`` (any sub-folder);
    rows dated outside the month are kept. ``chunksize`` is the write batch
    size of a JDBC target. Returns the target read back.
    """
    batch = _check_batch_size(chunksize)
    month_files(spark, root, year, month)  # fails before the target is touched
    df = read_month(spark, root, year, month, type_map)
    load_table(df, target, batch_size=batch)
    return read_table(spark, target)


def load_file(spark: SparkSession, data_path: str, target: Target, null_index: bool = False) -> DataFrame:
    """Replace ``target`` with the full contents of one Parquet or CSV file.

    The reader follows the suffix ('.parquet'; '.csv' or '.csv.gz' with
    inferred types); any other path is rejected before the target is
    touched. ``null_index=True`` adds the always-NULL leading ``index``
    column some older loads created.
    """
    df = read_by_extension(spark, data_path)
    if null_index:
        df = df.select(F.lit(None).cast("bigint").alias("index"), "*")
    load_table(df, target)
    return read_table(spark, target)


def load_sample(
    spark: SparkSession,
    root: str,
    year: int,
    month: int,
    target: Target,
    n: int = 100,
    type_map=YELLOW_TYPE_MAP,
) -> DataFrame:
    """Replace ``target`` with the first ``n`` typed rows of a month, numbered from 0."""
    rows = save_table(scan_month(spark, root, year, month, type_map, with_index=True, first=n), "sample")
    load_table(rows, target)  # every value has converted by now
    return read_table(spark, target)


def backfill_months(
    spark: SparkSession,
    root: str,
    months: Iterable[tuple[int, int]],
    target: Target,
    type_map=YELLOW_TYPE_MAP,
) -> DataFrame:
    """Load months into one table partitioned by (file_year, file_month).

    All requested months are read in one scan and written with dynamic
    partition overwrite, so reloading a month replaces only that month's
    rows. Missing files and bad values fail the run before anything is
    committed, leaving every month as it was. ``index`` restarts at 0 in
    each month. Columns that the table lacks are added to it, and columns
    that the files lack are NULL. A column of whole numbers becomes DOUBLE for
    the whole table once a month brings fractions. Any other value that does not
    fit the type which an earlier month gave its column fails the run.
    """
    if target.is_jdbc:
        raise ValueError("backfill needs a partitioned catalog table")
    df = scan_months(spark, root, list(months), text_columns(spark, target) | dict(type_map))
    return write_months(df, target)


def backfill_parquet_months(
    spark: SparkSession, root: str, target: Target, months: Iterable[tuple[int, int]] | None = None, service: str = "green"
) -> DataFrame:
    """``backfill_months`` for months that come as Parquet files; without ``months``, all that have files."""
    if target.is_jdbc:
        raise ValueError("backfill needs a partitioned catalog table")
    return write_months(scan_parquet_months(spark, root, service, months), target)


def write_months(df: DataFrame, target: Target) -> DataFrame:
    """Replace the months that a frame holds (file_year, file_month) in a table; returns the whole table."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(target.ident()):
        df.write.partitionBy("file_year", "file_month").saveAsTable(target.ident())
    else:
        rows = fit_to_table(df, target)
        key = "spark.sql.sources.partitionOverwriteMode"
        old = spark.conf.get(key)
        spark.conf.set(key, "dynamic")
        try:
            rows.write.insertInto(target.ident(), overwrite=True)
        finally:
            spark.conf.set(key, old)
    back = read_table(spark, target)
    lead = ["file_year", "file_month"]
    return back.select(*lead, *[c for c in back.columns if c not in lead])


def month_range(first: tuple[int, int], last: tuple[int, int]) -> list[tuple[int, int]]:
    """Every (year, month) from first to last inclusive."""
    (y, m), out = first, []
    while (y, m) <= tuple(last):
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out

