"""Whole CSV files held as text values, split into records that may span lines.

``cartload.sources.csv`` works line by line, so it can spread one large file
over many tasks. Files whose quoted fields hold line ends need the reader
here. It takes each file whole, as a delivery table or ``read_documents``
gives it, and splits it with Python's CSV reader, many files at a time in each
task. One file must fit in one row (2 GB).
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_END = "\x01"  # a record put behind a file's last one; it is lost if a quote is still open
_SPLIT = T.StructType([
    T.StructField("closed", T.BooleanType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("records", T.ArrayType(T.ArrayType(T.StringType()))),
])
_ARROW_TYPES = [pa.bool_(), pa.list_(pa.string()), pa.list_(pa.list_(pa.string()))]


def read_documents(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``(file_name, content)`` of the files under ``paths``, decompressed by suffix."""
    text = spark.read.text(paths, wholetext=True, recursiveFileLookup=True)
    return text.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content"))


def split_text(content: str | None) -> tuple[bool, list[str] | None, list[list[str]]]:
    """Whether a file's quotes are all closed, its header, and its data records."""
    csv.field_size_limit(sys.maxsize)
    found = [r for r in csv.reader(chain(io.StringIO(content or "", newline=""), [_END])) if r]
    if found.pop() != [_END]:
        return False, None, []
    return True, found[0] if found else None, found[1:]


def split_documents(docs: DataFrame) -> DataFrame:
    """Split ``content`` into records: adds ``closed``, ``header`` and ``records``.

    Records end at a line end outside quotes, and empty lines there are
    skipped. ``header`` holds the names of the first record (NULL in an empty
    file) and ``records`` the fields of the later ones. A file whose last quote
    is never closed has ``closed`` false, no header and no records.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc in (batch.slice(i, 1) for i in range(batch.num_rows)):
                found = split_text(doc.column("content")[0].as_py())
                added = [pa.array([value], kind) for value, kind in zip(found, _ARROW_TYPES)]
                yield pa.RecordBatch.from_arrays([*doc.columns, *added], [*doc.schema.names, *_SPLIT.names])

    return docs.mapInArrow(split, T.StructType([*docs.schema, *_SPLIT]))


def document_records(split: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per data record of ``split_documents``: the keys, ``record_no`` from 0, and ``fields``."""
    rows = split.select(*keys, F.posexplode("records").alias("record_no", "fields"))
    return rows.withColumn("record_no", F.col("record_no").cast("bigint"))
