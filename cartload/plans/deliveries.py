"""Trip files that are delivered, and delivered again, as whole CSV texts.

A delivery is a row of ``(delivery_id, file_name, content)``. ``take_in`` judges
new deliveries and adds them to a store, a folder with two Parquet tables:

* ``log``: one row per delivery, with its header, or the reason for its
  rejection and its content (the quarantine);
* ``records``: the typed data records.

The log row is written last and names the run that wrote its records. Records
of a run that stopped halfway are therefore never read, and a delivery that
is already in the log is not taken in again. One run at a time may write.
The trip table is read from the store: of each file, the accepted delivery
with the highest id counts. Columns can come and go between files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartload.functions.casts import try_convert
from cartload.functions.csvtext import field_by_name, name_keys
from cartload.functions.nulls import null_tokens_in_array
from cartload.operators.profile import sql_type_name
from cartload.schemas import YELLOW_COLUMNS, YELLOW_TYPE_MAP
from cartload.session import read_if_there, save_table, sized_broadcast, work_path
from cartload.sources.csv import apply_inferred, infer_types, inference_aggs, inferred_type
from cartload.sources.csv_documents import document_records, split_documents

_LOG = (
    "delivery_id bigint, file_name string, run string, header array<string>, reason string, content string"
)
# Names that later trip files add to the 18 columns, in the order reports show them.
LATER_COLUMNS = ["airport_fee", "shift_no", "driver_note"]


def deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/csv_deliveries.parquet")


def delivery_log(spark: SparkSession, store: str) -> DataFrame:
    """One row per delivery taken in so far; empty for a new store."""
    return read_if_there(spark, f"{store}/log", _LOG)


def quarantine(spark: SparkSession, store: str) -> DataFrame:
    """The rejected deliveries, each with its reason and content."""
    rejected = delivery_log(spark, store).where(F.col("reason").isNotNull())
    return rejected.select("delivery_id", "file_name", "reason", "content")


def _further(header: Column, fields: Column) -> Column:
    """The fields outside the 18 trip columns, by name in lower case; of a repeated name, the first."""
    keys = name_keys(header)
    names = F.array_except(keys, F.array(*[F.lit(c.lower()) for c in YELLOW_COLUMNS]))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.get(fields, (F.array_position(keys, n) - 1).cast("int"))))


def take_in(spark: SparkSession, new: DataFrame, store: str) -> None:
    """Judge the deliveries that the store does not know yet, and add them to it.

    A delivery is rejected whole if it has no header, a quote that is never
    closed, a record with more fields than the header, or a value that does
    not convert to its trip column's type.
    """
    known = delivery_log(spark, store).select("delivery_id")
    split = save_table(split_documents(new.join(known, "delivery_id", "left_anti")), "split-deliveries")
    run = uuid.uuid4().hex
    rows = document_records(split, ["delivery_id", "header"])
    rows = rows.withColumn("_values", null_tokens_in_array(F.col("fields")))
    texts = {c: field_by_name(F.col("_values"), name_keys(F.col("header")), c) for c in YELLOW_COLUMNS}
    typed = {c: try_convert(texts[c], YELLOW_TYPE_MAP[c]) for c in YELLOW_COLUMNS}
    reason = F.when(F.size("fields") > F.size("header"), F.lit("more fields than the header"))
    for c in YELLOW_COLUMNS:
        reason = reason.when(texts[c].isNotNull() & typed[c].isNull(), F.concat(F.lit(f"bad {c}: "), texts[c]))
    path = f"{store}/records/run={run}"
    rows.select(
        "delivery_id",
        F.col("record_no").alias("index"),
        *[v.alias(c) for c, v in typed.items()],
        _further(F.col("header"), F.col("_values")).alias("further"),
        reason.alias("reason"),
    ).write.parquet(path)
    bad = spark.read.parquet(path).groupBy("delivery_id").agg(F.min_by("reason", F.when(F.col("reason").isNotNull(), F.col("index"))).alias("_bad"))
    why = (
        F.when(~F.col("closed"), F.lit("a quote is never closed"))
        .when(F.col("header").isNull(), F.lit("no header"))
        .otherwise(F.col("_bad"))
    )
    log = split.join(bad, "delivery_id", "left").withColumn("reason", why)
    log.select(
        "delivery_id", "file_name", F.lit(run).alias("run"), "header", "reason",
        F.when(F.col("reason").isNotNull(), F.col("content")).alias("content"),
    ).write.mode("append").parquet(f"{store}/log")


def accepted(spark: SparkSession, store: str) -> DataFrame:
    return delivery_log(spark, store).where(F.col("reason").isNull()).drop("reason", "content")


def accepted_records(spark: SparkSession, store: str) -> DataFrame:
    """Data records of every accepted delivery, with each further column typed by all its values."""
    log = accepted(spark, store)
    names = [r[0] for r in log.select(F.explode("header")).distinct().collect()]  # one row per column name
    spelled = {c.lower(): c for c in sorted(names, reverse=True)} | {c.lower(): c for c in LATER_COLUMNS if c in names}
    listed = {c.lower() for c in YELLOW_COLUMNS}
    later = {c: i for i, c in enumerate(LATER_COLUMNS)}
    further = sorted((c for key, c in spelled.items() if key not in listed), key=lambda c: (later.get(c, len(later)), c))
    if not log.take(1):
        raise ValueError(f"no accepted delivery in {store}")
    records = spark.read.parquet(f"{store}/records")
    rows = records.join(sized_broadcast(log.select("delivery_id", "run", "file_name")), ["delivery_id", "run"])
    rows = rows.select(
        "delivery_id", "file_name", "index", *YELLOW_COLUMNS, *[F.col("further")[F.lit(c.lower())].alias(c) for c in further]
    )
    return apply_inferred(rows, infer_types(rows, further))


def delivered_trips(spark: SparkSession, store: str) -> DataFrame:
    """The trip table: the records of each file's last accepted delivery."""
    last = accepted(spark, store).groupBy("file_name").agg(F.max("delivery_id").alias("delivery_id"))
    return accepted_records(spark, store).join(sized_broadcast(last.select("delivery_id")), "delivery_id", "left_semi")


def _filled_store(spark: SparkSession, tables_dir: str) -> str:
    store = work_path(spark, "deliveries")
    take_in(spark, deliveries(spark, tables_dir), store)
    return store


def load_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take in all deliveries and return the trip table they leave."""
    return delivered_trips(spark, _filled_store(spark, tables_dir))


def changes(spark: SparkSession, store: str) -> DataFrame:
    """What each redelivery kept, added and removed since the file's last accepted delivery.

    Records are compared on the columns that both deliveries have, wherever
    they stand; of repeated records, as many are kept as both have.
    """
    in_file = Window.partitionBy("file_name").orderBy("delivery_id")
    pairs = accepted(spark, store).select(
        F.col("delivery_id").alias("pair_id"),
        "file_name",
        F.lag("delivery_id").over(in_file).alias("previous_id"),
        "header",
        F.lag("header").over(in_file).alias("_before"),
    )
    pairs = save_table(pairs.where(F.col("previous_id").isNotNull()), "delivery-pairs")
    common = F.array_intersect("header", "_before").alias("_common")
    sides = pairs.select("pair_id", F.col("pair_id").alias("delivery_id"), F.lit(1).alias("_new"), common).unionAll(
        pairs.select("pair_id", F.col("previous_id").alias("delivery_id"), F.lit(0).alias("_new"), common)
    )
    rows = accepted_records(spark, store)
    columns = [c for c in rows.columns if c not in ("delivery_id", "file_name", "index")]
    values = [F.when(F.array_contains("_common", c), F.col(f"`{c}`")).alias(f"v{i}") for i, c in enumerate(columns)]
    same = (
        rows.join(sized_broadcast(sides), "delivery_id")
        .select("pair_id", "_new", *values)
        .groupBy("pair_id", *[f"v{i}" for i in range(len(columns))])
        .agg(F.sum("_new").alias("_now"), F.sum(1 - F.col("_new")).alias("_then"))
    )
    kept = F.least("_now", "_then")
    counts = same.groupBy("pair_id").agg(
        F.sum(kept).alias("n_kept"), F.sum(F.col("_now") - kept).alias("n_added"), F.sum(F.col("_then") - kept).alias("n_removed")
    )
    return pairs.join(counts, "pair_id", "left").select(
        F.col("pair_id").alias("delivery_id"),
        "file_name",
        "previous_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_kept", "n_added", "n_removed")],
        F.array_sort(F.array_except("header", "_before")).alias("added_columns"),
        F.array_sort(F.array_except("_before", "header")).alias("removed_columns"),
    )


def diff_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take in all deliveries and compare each redelivery with the one before."""
    return changes(spark, _filled_store(spark, tables_dir))


def create_statements(spark: SparkSession, store: str, table: str = "yellow_taxi_data") -> DataFrame:
    """The CREATE TABLE statement that loading each accepted delivery alone would run."""
    log = accepted(spark, store)
    cells = spark.read.parquet(f"{store}/records").join(
        sized_broadcast(log.select("delivery_id", "run")), ["delivery_id", "run"], "left_semi"
    ).select("delivery_id", F.explode("further").alias("name", "text"))
    types = cells.groupBy("delivery_id", "name").agg(*inference_aggs(F.col("text"), "t")).select(
        "delivery_id", "name", inferred_type(F.col("t__n"), F.col("t__int"), F.col("t__num"), F.col("t__bool")).alias("type")
    )
    known = F.create_map(*[F.lit(x) for c in YELLOW_COLUMNS for x in (c, sql_type_name(YELLOW_TYPE_MAP[c].upper()))])
    inferred = F.create_map(*[F.lit(x) for t in ("BIGINT", "DOUBLE", "BOOLEAN", "STRING") for x in (t, sql_type_name(t))])
    columns = log.select("delivery_id", F.posexplode("header").alias("pos", "name"))
    columns = columns.withColumn("key", F.lower("name")).join(types.withColumnRenamed("name", "key"), ["delivery_id", "key"], "left")
    name = F.when(F.col("name").rlike("[A-Z]"), F.concat(F.lit('"'), "name", F.lit('"'))).otherwise(F.col("name"))
    sql_type = F.coalesce(F.try_element_at(known, F.col("name")), F.try_element_at(inferred, F.col("type")), F.lit("TEXT"))
    listed = columns.groupBy("delivery_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", F.concat_ws(" ", name, sql_type).alias("text")))).alias("_columns")
    )
    body = F.array_join(F.transform("_columns", lambda c: c["text"]), ", ")
    return listed.select("delivery_id", F.concat(F.lit(f"CREATE TABLE {table} ("), body, F.lit(")")).alias("ddl"))


def create_table_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take in all deliveries and preview the table that each would create."""
    return create_statements(spark, _filled_store(spark, tables_dir))


def scan_csv_multiline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The data records of every delivered file; unclosed files go to a table of failures instead."""
    split = save_table(split_documents(deliveries(spark, tables_dir)), "split-deliveries")
    split.where(~F.col("closed")).select("delivery_id", "file_name").write.parquet(work_path(spark, "unclosed-files"))
    return document_records(split, ["delivery_id"])
