"""Tables that streams update row by row, kept as plain Parquet folders.

Each micro-batch writes the rows it changed into its own partition (see
``batches``), a removed row with ``gone`` set. Of the rows with one key, the
latest batch's counts. Every ``SNAPSHOT_EVERY`` batches a batch writes the whole
table, so that readers never look at more than that many partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.session import read_if_there
from cartload.streaming.batches import write_batch

SNAPSHOT_EVERY = 32


def _latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_row"))
    return latest.where(~F.col("_row.gone")).select(*keys, *[f"_row.{c}" for c in values if c != "gone"])


def _changes(spark: SparkSession, out: str, schema: str, last: int) -> DataFrame:
    """The partitions that make up the table as it stood after batch ``last``."""
    rows = read_if_there(spark, out, f"{schema}, gone boolean, batch_id bigint")
    return rows.where(F.col("batch_id").between(last - last % SNAPSHOT_EVERY, last))


def read_table(spark: SparkSession, out: str, schema: str, keys: Sequence[str], before: int | None = None) -> DataFrame:
    """The table's rows, as they stand now or stood before the batch ``before``."""
    if before is None:
        last = read_if_there(spark, out, f"{schema}, gone boolean, batch_id bigint").agg(F.max("batch_id")).first()[0]
        before = 0 if last is None else last + 1
    return _latest(_changes(spark, out, schema, before - 1), keys)


def write_changes(changed: DataFrame, out: str, schema: str, keys: Sequence[str], batch_id: int) -> None:
    """Write a batch's changed and removed rows; a replay of the batch replaces them."""
    if batch_id % SNAPSHOT_EVERY == 0 and batch_id > 0:
        earlier = _changes(changed.sparkSession, out, schema, batch_id - 1)
        new = changed.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        changed = _latest(earlier.unionByName(new), keys).withColumn("gone", F.lit(False))
    write_batch(changed, out, batch_id)
