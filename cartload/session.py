"""Session helpers: the shared work folder and sized broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest lookup side that is broadcast to every task: rows and estimated bytes.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Intermediate tables and checkpoints go there, so every executor sees
    them. In local mode an unset directory is replaced by a fresh temporary
    one; on a cluster it must be configured.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="cartload-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/checkpoints")
    for local in ("file://", "file:"):
        if root.startswith(local):
            root = root[len(local):]
            break
    return root.rstrip("/")


def work_path(spark: SparkSession, kind: str) -> str:
    """A new, unused path under the work folder."""
    return f"{work_root(spark)}/{kind}/{uuid.uuid4().hex}"


def save_table(df: DataFrame, kind: str, row_group_bytes: int | None = None) -> DataFrame:
    """Write a frame as a Parquet table under the work folder and return it read back.

    Smaller row groups let more tasks share the reading of a large file.
    """
    path = work_path(df.sparkSession, kind)
    writer = df.write.option("parquet.block.size", row_group_bytes) if row_group_bytes else df.write
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_if_there(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table under a known schema, or an empty one if there is nothing at the path yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def estimated_row_bytes(schema: T.StructType) -> int:
    """A generous per-row size estimate from a schema (strings 64 bytes, arrays 16 elements)."""

    def width(dt: T.DataType) -> int:
        if isinstance(dt, T.StructType):
            return sum(width(f.dataType) for f in dt.fields) + 8
        if isinstance(dt, T.ArrayType):
            return 16 * width(dt.elementType) + 16
        if isinstance(dt, T.MapType):
            return 16 * (width(dt.keyType) + width(dt.valueType)) + 16
        if isinstance(dt, (T.StringType, T.BinaryType)):
            return 64
        return 8

    return width(schema)


def sized_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """Hint a broadcast only after checking the side's size.

    The side's rows are counted and its bytes estimated from the schema;
    over either bound the frame is returned unhinted, and the join falls
    back to a shuffle join (with adaptive skew handling).
    """
    n = df.count()
    small = n <= max_rows and n * estimated_row_bytes(df.schema) <= max_bytes
    return F.broadcast(df) if small else df
