"""Streaming loaders: monthly CSV files, raw CSV validation and text drop folders.

CSV files are picked up by Spark's file stream source (each file once, tracked
in the checkpoint); each micro-batch is then processed with the batch
operators and written exactly once into its own partition. Text folders are
listed anew by each run, as they may hold files that the source overlooks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.operators.validate import judge_lines
from cartload.schemas import YELLOW_COLUMNS, YELLOW_TYPE_MAP
from cartload.session import read_if_there
from cartload.sinks.tables import Target, counted, fit_to_table, read_table, text_columns
from cartload.sources.csv import (
    LINE_GROUP_BYTES,
    infer_unlisted_columns,
    lines_from_tagged,
    physical_lines,
    tag_text,
    type_rows,
)
from cartload.sources.files import decode_utf8, folders_below, list_entries, read_contents
from cartload.streaming.batches import earlier_batches, run_to_end, write_batch


def text_stream(spark: SparkSession, folder: str, name_glob: str, max_files: int = 16) -> DataFrame:
    """Lines of text files arriving below ``folder`` whose names match the glob."""
    return (
        spark.readStream.format("text")
        .option("maxFilesPerTrigger", max_files)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", name_glob)
        .load(folder)
        .select(
            "value",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
        )
    )


def _materialise(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").option("parquet.block.size", LINE_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.parquet(path)


# --------------------------------------------------------------- monthly files


def load_incremental(
    spark: SparkSession,
    folder: str,
    target: Target,
    checkpoint: str,
    audit: str,
    scratch: str,
    name_glob: str = "*.csv.gz",
    type_map=YELLOW_TYPE_MAP,
) -> None:
    """Load headed CSV files as they arrive into a table partitioned by batch.

    Batch 0 resets the target (any earlier content and schema are dropped);
    every batch then overwrites its own ``batch_id`` partition, so a
    replayed batch adds nothing. ``index`` is each row's 0-based position in
    its own file. Columns outside the type map are inferred when they first
    appear; whole numbers become DOUBLE once a file brings fractions. Later files
    may lack columns or bring new ones.
    Rows per file and batch go to the ``audit`` folder.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        s = df.sparkSession
        tagged = _materialise(tag_text(df), f"{scratch}/batch_id={batch_id}")
        lines = lines_from_tagged(s, tagged)
        types = (text_columns(s, target) if batch_id > 0 else {}) | dict(type_map)
        rows = infer_unlisted_columns(type_rows(lines, types, keep=["_file_index"]), types, ["_file_index"])
        rows = rows.withColumnRenamed("_file_index", "index")
        if batch_id == 0:
            # The very first batch resets the target: earlier rows and schema are dropped.
            empty = rows.withColumn("batch_id", F.lit(0).cast("bigint")).limit(0)
            s.sql(f"DROP TABLE IF EXISTS {target.ident()}")
            empty.write.partitionBy("batch_id").saveAsTable(target.ident())
        rows = fit_to_table(rows.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")), target)
        view = f"_incoming_{batch_id}"
        rows.drop("batch_id").createOrReplaceTempView(view)
        s.sql(f"INSERT OVERWRITE TABLE {target.ident()} PARTITION (batch_id={int(batch_id)}) SELECT * FROM {view}")
        s.catalog.dropTempView(view)
        counts = lines.files.select(F.col("_file").alias("file"), F.col("_n_data").alias("n_rows"))
        write_batch(counts, audit, batch_id)

    stream = text_stream(spark, folder, name_glob)
    run_to_end(
        lambda: stream.writeStream.foreachBatch(batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def incremental_table(spark: SparkSession, target: Target) -> DataFrame:
    """The loaded rows without the batch bookkeeping column."""
    return read_table(spark, target).drop("batch_id")


# --------------------------------------------------------------- raw CSV validation


def validate_stream(
    spark: SparkSession,
    folder: str,
    good: str,
    bad: str,
    checkpoint: str,
    scratch: str,
    name_glob: str = "*.csv*",
) -> None:
    """Judge the data lines of arriving CSV files; valid rows and quarantined lines go to two tables.

    Files whose header is reordered are bound by name. Lines keep their
    physical line numbers (header line 1, blank lines counted).
    """
    root = folder.rstrip("/") + "/"

    def batch(df: DataFrame, batch_id: int) -> None:
        tagged = _materialise(tag_text(df, keep_blank=True), f"{scratch}/batch_id={batch_id}")
        lines = physical_lines(tagged).select(
            F.expr(f"substring(_file, instr(_file, '{root}') + {len(root)})").alias("file_name"), "line_no", "line"
        )
        judged = _materialise(judge_lines(lines), f"{scratch}/judged/batch_id={batch_id}")
        write_batch(judged.where("valid").drop("line", "reason"), good, batch_id)
        write_batch(judged.where(~F.col("valid")).select("file_name", "line_no", "line", "reason"), bad, batch_id)

    stream = text_stream(spark, folder, name_glob)
    run_to_end(
        lambda: stream.writeStream.foreachBatch(batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def validated_table(spark: SparkSession, good: str, bad: str) -> DataFrame:
    """Both outputs as one judged table: valid typed rows and invalid lines with NULL values."""
    g = spark.read.parquet(good).drop("batch_id")
    b = spark.read.parquet(bad).select("file_name", "line_no")
    nulls = [F.lit(None).cast(g.schema[c].dataType).alias(c) for c in YELLOW_COLUMNS]
    return g.unionByName(b.select("file_name", "line_no", F.lit(False).alias("valid"), *nulls))


# --------------------------------------------------------------- text folders


def add_text_files(
    spark: SparkSession,
    root: str,
    out: str,
    quarantine: str,
    checkpoint: str,
    skip_name: str = "list_files.py",
) -> int:
    """Add each new regular file below ``root`` to a table, exactly once; returns how many were new.

    Spark's file stream overlooks empty and hidden files, so each run lists the
    folders itself and takes what the table does not hold yet. A run writes its own
    ``batch_id`` partition and then notes in ``checkpoint`` that it is finished; the
    run after a stopped one writes the same partition anew. Undecodable files
    are also written to the quarantine.
    """
    schema = "dir_path string, name string, content string, utf8_ok boolean"
    last = read_if_there(spark, checkpoint, "batch_id bigint").agg(F.max("batch_id")).first()[0]
    batch_id = 0 if last is None else last + 1
    entries = list_entries(spark, folders_below(spark, root)).where(~F.col("is_dir") & (F.col("name") != skip_name))
    seen = earlier_batches(spark, out, batch_id, schema).select("dir_path", "name")
    text, ok = decode_utf8()
    fresh = read_contents(entries.join(seen, ["dir_path", "name"], "left_anti"))
    rows = fresh.select("dir_path", "name", text.alias("content"), ok.alias("utf8_ok"))
    n_rows = counted(rows, lambda new: write_batch(new, out, batch_id))
    added = spark.read.schema(schema).parquet(f"{out}/batch_id={batch_id}")
    write_batch(added.where(~F.col("utf8_ok")).select("dir_path", "name"), quarantine, batch_id)
    if n_rows:
        spark.createDataFrame([(batch_id,)], "batch_id bigint").coalesce(1).write.mode("append").parquet(checkpoint)
    return n_rows
