"""Helpers for tables of whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.functions.names import named
from cartload.session import sized_broadcast


OTHERS = "other_columns"
BATCH_BYTES = 4 * 2**20


def in_small_batches(texts: DataFrame) -> DataFrame:
    """The same frame, after bounding the bytes of the session's Arrow batches.

    Spark's own bounds let 64 MB of texts into one batch, which is held
    several times over while it moves between the JVM and Python.
    """
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return texts


def unused_name(docs: DataFrame, name: str) -> str:
    """The name, or a longer one if a column has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The used columns as they are, and all others packed into one, so that none of their names is in the way."""
    others = [named(c).alias(c) for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(*others).alias(OTHERS) if others else F.lit(None).cast("string").alias(OTHERS))


def put_back(found: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs``, in its order, from rows that went through ``set_aside``."""
    return found.select(*(named(c) if c in used else F.col(OTHERS).getField(c).alias(c) for c in docs.columns))


def without_rows(docs: DataFrame, keys: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows whose id and ``text_hash`` (xxhash64 of the text) are not among the keys.

    The keys are broadcast if their size allows it, and joined by a shuffle otherwise.
    """
    keys = sized_broadcast(keys.select(F.col(doc_id).alias("_id"), F.col("text_hash").alias("_hash")).distinct())
    same = docs[doc_id].eqNullSafe(keys["_id"]) & (F.xxhash64(docs[text]) == keys["_hash"])
    return docs.join(keys, same, "left_anti")
