"""Sharding by minimax contiguous partition.

Rows with equal texts stay together: a hash of the text puts them into one of
``BINS`` ordered bins, which are never cut. The smallest shard capacity for
which the bins, filled in order, fit into the wanted number of shards is found
by binary search, and the bins are cut there. No other contiguous cut of the
bins has a smaller largest shard.

The driver only sees one row a bin. Slots within a shard are numbered without
bringing a shard into one task: rows are numbered within cells (a bin, or a
part of a large bin), and each cell starts where the one before it ends.

Defined results: a null text has no bytes and is kept with the empty texts.
Shards may stay empty if there are fewer groups than shards or one group
outweighs them. Repeated rows each get a slot.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartload.session import save_table

BINS = 2**15
ROW_BYTES = 16  # what a row costs besides its text


def greedy_cuts(ends: list[int], capacity: int, shards: int) -> list[int] | None:
    """Where each shard ends if filled up to a capacity in order; None if the shards don't suffice.

    ``ends`` are running totals of the group sizes; the result counts groups.
    """
    cuts, at, base = [], 0, 0
    for _ in range(shards):
        at = bisect_right(ends, base + capacity, at)
        cuts.append(at)
        if at == len(ends):
            return cuts + [at] * (shards - len(cuts))
        base = ends[at - 1] if at else 0
    return None


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Where each shard ends so that the largest shard is as small as the order of the groups allows."""
    ends = list(accumulate(sizes))
    if not ends:
        return [0] * shards
    low, high = max(max(sizes), -(-ends[-1] // shards)), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(ends, middle, shards):
            high = middle
        else:
            low = middle + 1
    return greedy_cuts(ends, low, shards)


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", bins: int = BINS) -> DataFrame:
    """Every row's key, size and text checksum with its shard and its slot there."""
    spark = docs.sparkSession
    value = F.coalesce(F.col(text), F.lit(""))
    rows = save_table(
        docs.select(
            F.col(key),
            (F.octet_length(value) + F.lit(ROW_BYTES)).cast("bigint").alias("size"),
            F.crc32(F.encode(value, "utf-8")).alias("text_crc32"),
            F.pmod(F.xxhash64(value), F.lit(bins)).cast("int").alias("bin"),
        ),
        "shard-rows",
    )
    totals = {r["bin"]: r for r in rows.groupBy("bin").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    order = sorted(totals)
    cuts = minimax_cuts([totals[b]["size"] for b in order], shards)
    # Large bins are numbered in parts, dealt by key, so that no task gets far more rows than others.
    part_rows = max(1000, -(-sum(t["n"] for t in totals.values()) // bins))
    placed = [(b, bisect_right(cuts, i), -(-totals[b]["n"] // part_rows)) for i, b in enumerate(order)]
    places = spark.createDataFrame(placed, "bin int, shard int, parts int")  # a row a bin at most
    rows = rows.join(F.broadcast(places), "bin").withColumn(
        "part", F.pmod(F.xxhash64(F.col(key), F.col("bin")), F.col("parts")).cast("int")
    )
    cells = rows.groupBy("shard", "bin", "part").agg(F.count("*").alias("n"))  # at most two a bin on average
    before = Window.partitionBy("shard").orderBy("bin", "part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = cells.select("bin", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("bin", "part").orderBy(key, "size")
    return rows.join(F.broadcast(firsts), ["bin", "part"]).select(
        key, "size", "text_crc32", "shard", (F.col("first") + F.row_number().over(within) - 1).alias("slot")
    )


def shard_report(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 40 shards of near equal size, copies of a text together."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return assign_shards(docs, 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
