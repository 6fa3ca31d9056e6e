"""Connected components of a link table, for graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.session import save_table


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """For every node of links (a, b), both longs: its component's smallest node (node, component).

    Each step hangs a node's larger neighbours, then its smaller ones, under
    the smallest node it knows, until every node hangs under its component's
    smallest one. The number of steps grows with the logarithm of the longest
    path. Links of a node to itself are allowed and keep it in the result.
    """
    edges = save_table(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component-links"
    )
    state = _state(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # A node that is its own smallest neighbour keeps itself.
        large = large.union(edges.where("a = b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").union(least)
        edges = save_table(small.distinct(), "component-links")
        before, state = state, _state(edges)
        if before == state:
            break
    return edges.select(F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("component")).distinct()
