"""Describe a loaded frame: shape, column types and load chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartload.schemas import POSTGRES_TYPES


def spark_type_name(dt: T.DataType) -> str:
    """Spark SQL type name: BIGINT, DOUBLE, STRING, TIMESTAMP_NTZ, ..."""
    return dt.simpleString().upper()


def sql_type_name(spark_type: str) -> str:
    """PostgreSQL column type a load creates for a Spark type name."""
    if spark_type.startswith("DECIMAL"):
        return spark_type.replace("DECIMAL", "NUMERIC")
    return POSTGRES_TYPES.get(spark_type, "TEXT")


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: name, position, Spark and SQL types, plus the frame's shape.

    The row count is one aggregate; the column rows come from the schema.
    """
    fields = df.schema.fields
    cols = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i).alias("position"),
            F.lit(spark_type_name(f.dataType)).alias("spark_type"),
            F.lit(sql_type_name(spark_type_name(f.dataType))).alias("sql_type"),
        )
        for i, f in enumerate(fields)
    ]
    counted = df.agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(F.inline(F.array(*cols)), "n_rows", F.lit(len(fields)).alias("n_columns"))


def create_table_ddl(df: DataFrame, table: str) -> str:
    """The CREATE TABLE statement (PostgreSQL types) a load of the frame issues."""
    cols = ",\n".join(
        f'\t"{f.name}" {sql_type_name(spark_type_name(f.dataType))}' for f in df.schema.fields
    )
    return f'CREATE TABLE "{table}" (\n{cols}\n)'


def chunk_counts(df: DataFrame, chunk_size: int, index: str = "index") -> DataFrame:
    """Rows in each consecutive chunk of ``chunk_size`` rows by a 0-based index.

    Every chunk but the last is full; an empty frame gives no chunks.
    """
    if chunk_size < 1:
        raise ValueError("chunk size must be at least 1")
    return (
        df.groupBy(F.floor(F.col(index) / chunk_size).cast("bigint").alias("chunk"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(int(chunk_size)).cast("bigint").alias("chunk_size"), "chunk", "n_rows")
    )
