"""Table targets: a Spark catalog table or a JDBC table.

``replace_table`` and ``append_table`` are the two primitives a load is made
of. ``load_table`` replaces a target with a frame's rows safely: the rows
are computed completely (every conversion checked) before the target is
touched, so a failing load leaves the old table in place and a rerun after a
stop yields the same table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartload.functions.casts import convert_or_fail
from cartload.functions.names import named, quoted
from cartload.session import work_path

DEFAULT_BATCH_SIZE = 100_000


@dataclass(frozen=True)
class Target:
    """Where a load writes.

    ``name`` is used exactly as given (spaces and all) as one identifier.
    Without ``url`` it names a table of the Spark catalog, optionally in
    ``database``; with ``url`` it names a table of that JDBC database,
    ``properties`` carries the user, password and driver class, and
    ``max_connections`` caps the concurrent JDBC writers.
    """

    name: str
    database: str | None = None
    url: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict)
    max_connections: int | None = None

    @property
    def is_jdbc(self) -> bool:
        return self.url is not None

    def ident(self, suffix: str = "") -> str:
        """Quoted catalog identifier of this table (or a sibling with a suffix)."""
        part = _quote(catalog_name(self.name) + suffix)
        return f"{_quote(self.database)}.{part}" if self.database else part


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


_PLAIN = re.compile(r"[a-z0-9_]+")


def catalog_name(name: str) -> str:
    """The catalog identifier standing for a table name used exactly as given.

    The catalog accepts only lower-case letters, digits and '_', and folds
    case, so names such as ' trips' or 'Trips' would collide with 'trips'
    or be refused. Plain names are kept; any other name becomes 'x__'
    followed by the hex of its UTF-8 bytes, which no plain name starts with.
    """
    if _PLAIN.fullmatch(name) and not name.startswith("x__"):
        return name
    return "x__" + name.encode("utf-8").hex()


def table_exists(spark: SparkSession, target: Target) -> bool:
    if target.is_jdbc:
        try:
            read_table(spark, target).limit(0).collect()
            return True
        except Exception:
            return False
    return spark.catalog.tableExists(target.ident())


def read_table(spark: SparkSession, target: Target) -> DataFrame:
    """The target's current rows."""
    if target.is_jdbc:
        return (
            spark.read.format("jdbc")
            .option("url", target.url)
            .option("dbtable", _jdbc_name(target.name))
            .option("preferTimestampNTZ", "true")
            .option("pushDownPredicate", "false")
            .options(**dict(target.properties))
            .load()
        )
    return spark.table(target.ident())


def _jdbc_name(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _jdbc_write(df: DataFrame, target: Target, mode: str, batch_size: int) -> None:
    writer = (
        df.write.format("jdbc")
        .mode(mode)
        .option("url", target.url)
        .option("dbtable", _jdbc_name(target.name))
        .option("batchsize", str(batch_size))
        .options(**dict(target.properties))
    )
    if target.max_connections:
        writer = writer.option("numPartitions", str(int(target.max_connections)))
    writer.save()


def replace_table(df: DataFrame, target: Target) -> None:
    """Drop whatever table exists and create it empty with the frame's schema."""
    schema_only = df.limit(0)
    schema_only.schema  # resolve the source before touching the target
    if target.is_jdbc:
        _jdbc_write(schema_only, target, "overwrite", DEFAULT_BATCH_SIZE)
        return
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {target.ident()}")
    schema_only.write.saveAsTable(target.ident())


def align_to_table(df: DataFrame, table_schema) -> DataFrame:
    """Order columns as the table does, adding typed NULLs for omitted ones.

    Columns bind by name; a frame column the table lacks is an error.
    """
    names = {f.name.lower(): f for f in table_schema.fields}
    extra = [c for c in df.columns if c.lower() not in names]
    if extra:
        raise ValueError(f"columns not in the target table: {extra}")
    present = {c.lower(): c for c in df.columns}
    return df.select(
        *[
            (F.col(present[f.name.lower()]) if f.name.lower() in present else F.lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in table_schema.fields
        ]
    )


def append_table(df: DataFrame, target: Target, batch_size: int = DEFAULT_BATCH_SIZE) -> None:
    """Insert the frame's rows by column name, keeping duplicates.

    Columns the frame omits are left NULL; a missing table is created with
    the frame's schema.
    """
    spark = df.sparkSession
    if not table_exists(spark, target):
        if target.is_jdbc:
            _jdbc_write(df, target, "append", batch_size)
        else:
            df.write.mode("append").saveAsTable(target.ident())
        return
    aligned = align_to_table(df, read_table(spark, target).schema)
    if target.is_jdbc:
        _jdbc_write(aligned, target, "append", batch_size)
    else:
        aligned.write.insertInto(target.ident())


def _is_empty(table: DataFrame, name: str) -> bool:
    return not table.where(named(name).isNotNull()).take(1)


def text_columns(spark: SparkSession, target: Target) -> dict[str, str]:
    """The catalog table's columns that hold text, as a type map; later loads keep their values as text."""
    if not spark.catalog.tableExists(target.ident()):
        return {}
    table = spark.table(target.ident())
    return {name: kind for name, kind in table.dtypes if kind == "string" and not _is_empty(table, name)}


def retype_columns(spark: SparkSession, target: Target, types: Mapping[str, str]) -> None:
    """Give columns of a catalog table other types, keeping their values and the table's partitions.

    Parquet files hold the type of each column, so the table is written anew under another
    name, and then takes the old one's place.
    """
    table = spark.table(target.ident())
    partitions = [c.name for c in spark.catalog.listColumns(target.ident()) if c.isPartition]
    staging = target.ident(f"__staging_{uuid.uuid4().hex[:12]}")
    rows = table.withColumns({name: named(name).cast(kind) for name, kind in types.items()})
    rows.write.partitionBy(*partitions).saveAsTable(staging)
    swap_in(spark, staging, target)
    if partitions:  # some catalogs still look for them in the staged table's folder
        spark.sql(f"MSCK REPAIR TABLE {target.ident()} DROP PARTITIONS")
        spark.sql(f"MSCK REPAIR TABLE {target.ident()} ADD PARTITIONS")


def swap_in(spark: SparkSession, staging: str, target: Target) -> None:
    """Drop the target and give a staged table its name.

    A stop in between leaves the rows complete in the staged table.
    """
    spark.sql(f"DROP TABLE IF EXISTS {target.ident()}")
    spark.sql(f"ALTER TABLE {staging} RENAME TO {target.ident()}")


def fit_to_table(df: DataFrame, target: Target) -> DataFrame:
    """The frame with the columns of a catalog table, in the table's order.

    Columns match by name in any case. Columns that the table lacks are added to
    it, and columns that the frame lacks are NULL. A column of whole numbers
    becomes DOUBLE if the frame brings fractions, and one without any value takes
    the frame's type. Any other value that the table's type cannot hold fails the
    write.
    """
    spark, ident = df.sparkSession, target.ident()
    names = {name.lower(): name for name in df.columns}
    types = {name.lower(): kind for name, kind in df.dtypes}
    table = spark.table(ident)
    known = {name.lower() for name in table.columns}
    added = [f"{quoted(names[key])} {kind}" for key, kind in types.items() if key not in known]
    if added:
        spark.sql(f"ALTER TABLE {ident} ADD COLUMNS ({', '.join(added)})")
    wider = {
        name: types[name.lower()]
        for name, kind in table.dtypes
        if (kind, types.get(name.lower())) == ("bigint", "double")
        or (kind == "string" and types.get(name.lower(), kind) != kind and _is_empty(table, name))
    }
    if wider:
        retype_columns(spark, target, wider)
    columns = []
    for name, kind in spark.table(ident).dtypes:
        key = name.lower()
        value = named(names[key]) if key in names else F.lit(None).cast(kind)
        if types.get(key, kind) != kind:
            value = convert_or_fail(value.cast("string"), kind, name)
        columns.append(value.alias(name))
    return df.select(*columns)


def is_bad_input(error: Exception) -> bool:
    """Whether a load failed over what its files hold, and not for lack of a working cluster."""
    return isinstance(error, ValueError) or "USER_RAISED_EXCEPTION" in str(error)


def counted(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Write a frame and return its number of rows, counted while they are written."""
    seen = Observation()
    write(df.observe(seen, F.count(F.lit(1)).alias("n_rows")))
    return seen.get["n_rows"]


def stage_rows(df: DataFrame, target: Target) -> tuple[str, int]:
    """Write a frame beside a catalog target; returns the staged table's identifier and its number of rows."""
    staging = target.ident(f"__staging_{uuid.uuid4().hex[:12]}")
    try:
        return staging, counted(df, lambda rows: rows.write.saveAsTable(staging))
    except Exception:
        df.sparkSession.sql(f"DROP TABLE IF EXISTS {staging}")
        raise


def load_table(df: DataFrame, target: Target, batch_size: int = DEFAULT_BATCH_SIZE) -> int:
    """Replace the target with the frame's rows and return their number; a failure leaves the target intact.

    Catalog targets are written under a staging name and swapped in by a
    rename. JDBC targets are fed from a copy written to the shared work
    folder first, so conversion errors surface before the target is dropped.
    """
    spark = df.sparkSession
    if target.is_jdbc:
        path = work_path(spark, "load")
        n_rows = counted(df, lambda rows: rows.write.parquet(path))
        _jdbc_write(spark.read.parquet(path), target, "overwrite", batch_size)
        return n_rows
    staging, n_rows = stage_rows(df, target)
    swap_in(spark, staging, target)
    return n_rows
