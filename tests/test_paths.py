"""File names with spaces, brackets and percent signs, and Parquet files of differing types."""

from __future__ import annotations

import gzip

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cartload.sources.files import list_text_files
from cartload.sources.parquet import read_mixed_parquet


def test_oddly_named_text_files(spark, tmp_path):
    names = ["a[1].txt", "b c.txt", "d%20e.txt", "f{g}.txt"]
    for n in names:
        (tmp_path / n).write_text(n)
    rows = list_text_files(spark, [str(tmp_path)]).collect()
    assert sorted((r["name"], r["content"]) for r in rows) == [(n, n) for n in names]


def test_mixed_parquet_types(spark, tmp_path):
    spark.range(3).select(F.col("id").alias("n"), F.lit("x").alias("s")).write.parquet(f"{tmp_path}/a")
    spark.createDataFrame([(4.0,), (None,)], "n double").write.parquet(f"{tmp_path}/b")
    rows = read_mixed_parquet(spark, str(tmp_path), {"n": "bigint", "s": "string"})
    assert sorted(((r["n"], r["s"]) for r in rows.collect()), key=str) == [(0, "x"), (1, "x"), (2, "x"), (4, None), (None, None)]
    spark.createDataFrame([(1.5,)], "n double").write.parquet(f"{tmp_path}/c")
    with pytest.raises(PySparkException, match="not a whole number"):
        read_mixed_parquet(spark, str(tmp_path), {"n": "bigint"}).collect()
