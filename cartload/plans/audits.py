"""Audits of raw trip CSV lines held as a table (``trip_csv_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartload.operators import validate

from cartload.session import work_path


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/trip_csv_lines.parquet")


def normalize_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each data line's fields with missing-value tokens as NULL."""
    return validate.normalize_nulls(raw_lines(spark, tables_dir))


def validate_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every data line; valid rows go to a typed table, the rest to a quarantine.

    The judged lines are written once to the work folder; both outputs and
    the returned frame read that copy.
    """
    judged = validate.judge_lines(raw_lines(spark, tables_dir))
    path = work_path(spark, "judged-lines")
    judged.write.parquet(path)
    judged = spark.read.parquet(path)
    good, bad = validate.split_judged(judged)
    good.write.parquet(work_path(spark, "valid-trips"))
    bad.write.parquet(work_path(spark, "quarantine"))
    return judged.drop("line", "reason")


HEADER_DRIFT_REPORT_SQL = validate.HEADER_DRIFT_REPORT_SQL


def header_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's header against the expected trip columns."""
    return validate.header_drift_report(raw_lines(spark, tables_dir))


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every raw file accounted for."""
    return validate.load_audit(raw_lines(spark, tables_dir))
