"""Loads of files that are not alike, and previews of files with bad values."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from cartload.functions.csvtext import parse_line
from cartload.operators.graph import connected_components, pagerank
from cartload.plans import jobs
from cartload.sinks.tables import Target, read_table
from cartload.streaming.loads import incremental_table, load_incremental
from cartload.streaming.trips import YELLOW_SCHEMA, dedupe_stream


def test_quoted_field_with_a_line_separator(spark):
    lines = spark.createDataFrame([('a,"b \u2028 ""c"",",""',)], "line string")
    assert lines.select(parse_line(F.col("line"), 3)["fields"]).first()[0] == ["a", 'b \u2028 "c",', ""]


def test_graph_iterations_settle_or_fail(spark):
    chain = spark.createDataFrame([(i, i + 1, 1.0) for i in range(13)], "src bigint, dst bigint, weight double")
    assert {r["component"] for r in connected_components(chain).collect()} == {0}
    with pytest.raises(RuntimeError):
        pagerank(chain, damping=0.99, max_iter=2)


def test_header_names_with_dots_and_repetitions(spark, work_dir):
    path = f"{work_dir}/headers/odd.csv"
    os.makedirs(os.path.dirname(path))
    with open(path, "w") as out:
        out.write("a.b,x,x,`q`\n1,2,3.5,w\n4,5,6,\n")
    found = jobs.load_file(spark, path, Target("odd_headers"))
    assert found.dtypes == [("a.b", "bigint"), ("x", "bigint"), ("x.1", "double"), ("`q`", "string")]
    assert sorted(tuple(r) for r in found.collect()) == [(1, 2, 3.5, "w"), (4, 5, 6.0, None)]


def test_stream_keeps_the_first_of_repeated_records(spark, work_dir):
    """Repetitions inside a batch and across restarts, with nulls and a negative zero."""
    source, out, checkpoint = (f"{work_dir}/repeats-{kind}" for kind in ("in", "out", "checkpoint"))
    empty = spark.createDataFrame([], YELLOW_SCHEMA)
    waves = [[("a", 1, 0.0), ("a", 0, -0.0), ("a", 2, 1.0)], [("b", 0, 0.0), ("b", 1, 2.0), ("b", 2, None)], [("c", 0, None)]]
    for wave in waves:
        rows = spark.createDataFrame(wave, "source_file string, file_row bigint, fare_amount double")
        empty.unionByName(rows, allowMissingColumns=True).write.mode("append").parquet(source)
        dedupe_stream(spark, source, out, checkpoint)
    kept = {(r["source_file"], r["file_row"]) for r in spark.read.parquet(out).collect()}
    assert kept == {("a", 0), ("a", 2), ("b", 1), ("b", 2)}
