"""Column expressions over trip records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartload.functions.nulls import NA_TOKENS


def pickup_date(ts: str = "tpep_pickup_datetime") -> Column:
    """Calendar date of a timestamp as stored (no time-zone shift)."""
    return F.to_date(F.col(ts))


def pickup_month(ts: str = "tpep_pickup_datetime") -> Column:
    """'YYYY-MM' of a timestamp."""
    return F.date_format(F.col(ts), "yyyy-MM")


def file_month(source: str = "source_file") -> Column:
    """'YYYY-MM' of the month a trip file is named for."""
    return F.regexp_extract(F.col(source), r"(\d{4}-\d{2})[^/]*$", 1)


def file_year_month(source: str = "source_file") -> tuple[Column, Column]:
    """(year, month) INT of the month a trip file is named for."""
    pattern = r"(\d{4})-(\d{2})[^/]*$"
    return (
        F.regexp_extract(F.col(source), pattern, 1).cast("int"),
        F.regexp_extract(F.col(source), pattern, 2).cast("int"),
    )


def duration_minutes(start: str = "tpep_pickup_datetime", end: str = "tpep_dropoff_datetime") -> Column:
    """Minutes from start to end, exact to the microsecond."""
    return F.expr(f"timestampdiff(MICROSECOND, `{start}`, `{end}`)") / F.lit(60_000_000.0)


def usable_duration(start: str = "tpep_pickup_datetime", end: str = "tpep_dropoff_datetime") -> Column:
    """Minutes when the end is known and not before the start, else NULL."""
    return F.when(F.col(end).isNotNull() & (F.col(end) >= F.col(start)), duration_minutes(start, end))


def lookup_text(c: str) -> Column:
    """Lookup text as a CSV load reads it: missing-value tokens become NULL."""
    return F.when(~F.col(c).isin(list(NA_TOKENS)), F.col(c))
