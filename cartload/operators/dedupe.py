"""First copies of repeated records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartload.session import sized_broadcast

_ROW_BITS = 40


def first_copies(
    df: DataFrame, keys: Sequence[str], file: str = "source_file", row: str = "file_row"
) -> DataFrame:
    """One row per group of records equal in ``keys``: the group's copy count and
    the file and row of its first copy (smallest file, then row).

    The (file, row) position is packed into one long, the file's rank among
    the distinct files times 2^40 plus the row, so the grouping is a hash
    aggregation with a map-side combine rather than a sort of every record.
    The file ranks come from a window over the distinct files only.
    """
    files = df.select(file).distinct()
    files = files.withColumn("_fid", F.row_number().over(Window.orderBy(file)) - 1).cache()
    ranked = df.join(sized_broadcast(files), file)
    packed = F.col("_fid") * F.lit(1 << _ROW_BITS) + F.col(row)
    grouped = ranked.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_copies"), F.min(packed).alias("_first"))
    grouped = grouped.withColumn("_fid", F.shiftright("_first", _ROW_BITS)).withColumn(
        row, F.col("_first").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    )
    return grouped.join(sized_broadcast(files), "_fid").select(file, row, "n_copies", *keys)
