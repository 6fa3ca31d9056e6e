"""Exactly-once micro-batch output.

``foreachBatch`` runs at least once per batch: after a failure the last
batch is replayed with the same id. Every output here is therefore written
into its own ``batch_id=N`` partition with overwrite, so a replay replaces
what the failed attempt wrote instead of adding to it. Readers see the
union of the partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Replace the ``batch_id`` partition of a Parquet table folder with ``df``."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch_id={int(batch_id)}")


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """All committed batch partitions of a table folder, without ``batch_id``."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    try:
        df = reader.parquet(root)
    except Exception:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    return df.drop("batch_id")


def earlier_batches(spark: SparkSession, root: str, batch_id: int, schema: str) -> DataFrame:
    """Rows written by batches before ``batch_id`` (a replay ignores its own)."""
    df = spark.read.schema(f"{schema}, batch_id bigint").parquet(root) if _exists(spark, root) else None
    if df is None:
        return spark.createDataFrame([], schema)
    return df.where(df["batch_id"] < batch_id).drop("batch_id")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def run_to_end(start: Callable[[], StreamingQuery]) -> None:
    """Start a query with an available-now trigger and wait until it has processed everything."""
    q = start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
