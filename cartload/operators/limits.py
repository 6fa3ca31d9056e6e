"""Positional limits: the first rows of a read in file order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_rows(df: DataFrame, n: int, order_by: str = "index", position: str | None = None) -> DataFrame:
    """The first ``n`` rows by a source-position column; only the schema when n is 0.

    A top-n on the position column: every task keeps its own n smallest
    rows and the driver merges those, so the result never depends on which
    task reads faster. With ``position`` the order column is renamed.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    out = df.limit(0) if n == 0 else df.orderBy(F.col(order_by)).limit(n)
    if position and position != order_by:
        out = out.withColumnRenamed(order_by, position)
    return out
