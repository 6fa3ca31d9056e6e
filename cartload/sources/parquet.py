"""Parquet trip files, read with the types their footers declare."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartload.sources.csv import literal_path


def scan_parquet(spark: SparkSession, paths: str | Sequence[str], with_source: bool = False) -> DataFrame:
    """All rows and columns of the files, in file column order.

    With ``with_source`` a leading ``_file`` column names each row's file.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    df = reader.parquet(*([paths] if isinstance(paths, str) else list(paths)))
    if with_source:
        return df.select(df["_metadata.file_path"].alias("_file"), *df.columns)
    return df


def file_counts(rows: DataFrame) -> DataFrame:
    """``_file`` and ``_n_data``, the rows of each file of a Parquet scan; only footers are read."""
    return rows.groupBy(F.col("_metadata.file_path").alias("_file")).agg(F.count(F.lit(1)).alias("_n_data"))


def _as_type(stored: T.DataType, name: str, type_name: str) -> Column:
    """A column converted to a type without changing any value; a number that is not whole fails."""
    value = F.col(f"`{name}`")
    if type_name == "bigint" and isinstance(stored, (T.DoubleType, T.FloatType, T.DecimalType)):
        whole = value.try_cast("bigint")
        message = F.concat(F.lit(f"column {name}: not a whole number: "), value.cast("string"))
        value = F.when(value.isNull() | (whole.cast(stored) == value), whole).otherwise(F.raise_error(message).cast("bigint"))
    return value.cast(type_name).alias(name)


def read_mixed_parquet(spark: SparkSession, folder: str, types: Mapping[str, str]) -> DataFrame:
    """Read Parquet files that store a column under different types, or lack it.

    Returns ``_file`` and the columns of ``types``, bound by name. Files are
    read together with all others of the same schema. The driver reads one
    footer per file.
    """
    files = spark.read.option("recursiveFileLookup", "true").format("binaryFile").load(folder).inputFiles()
    groups: dict[str, list[str]] = {}
    for path in map(literal_path, sorted(files)):
        groups.setdefault(spark.read.parquet(path).schema.json(), []).append(path)
    if not groups:
        raise FileNotFoundError(f"no Parquet file under {folder}")
    parts = []
    for schema, paths in groups.items():
        stored = {f.name: f.dataType for f in T.StructType.fromJson(json.loads(schema))}
        columns = [
            _as_type(stored[c], c, t) if c in stored else F.lit(None).cast(t).alias(c) for c, t in types.items()
        ]
        parts.append(spark.read.parquet(*paths).select(F.col("_metadata.file_path").alias("_file"), *columns))
    return reduce(DataFrame.unionByName, parts)
