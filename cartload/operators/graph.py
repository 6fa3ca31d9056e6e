"""Iterative graph algorithms on edge DataFrames.

Each iteration is a join of the current vertex values with the edges and an
aggregation by destination. Every iteration's vertex table is checkpointed
to the reliable checkpoint folder: the plan stays one step deep (it would
otherwise double each iteration, since the vertex table is used twice) and
a lost executor recomputes at most one step.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.session import work_root


def _settle(df: DataFrame, step: int) -> DataFrame:
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 10_000,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
) -> DataFrame:
    """Weighted PageRank: ``(node, rank)``, ranks summing to 1.

    The fixed point of r(v) = (1-d)/N + d * (sum_u r(u) w(u,v)/out(u) + D/N),
    where D is the rank held by nodes without outgoing weight, iterated until
    the L1 change falls below ``tol``. Not getting there within ``max_iter``
    steps is an error.
    """
    e = edges.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(F.sum(weight).alias("w"))
    out = e.groupBy("src").agg(F.sum("w").alias("out"))
    e = e.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p")).cache()
    nodes = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.join(out.select(F.col("src").alias("node"), F.lit(False).alias("dangling")), "node", "left")
    nodes = nodes.select("node", F.coalesce("dangling", F.lit(True)).alias("dangling")).cache()
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    ranks = _settle(nodes.withColumn("rank", F.lit(1.0 / n)), 0)
    dangling_mass = ranks.where("dangling").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for step in range(1, max_iter + 1):
        contrib = (
            e.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        )
        new = (
            ranks.select("node", "dangling", F.col("rank").alias("old"))
            .join(contrib, "node", "left")
            .select(
                "node",
                "dangling",
                "old",
                (
                    F.lit((1 - damping) / n)
                    + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling_mass / n))
                ).alias("rank"),
            )
        )
        new = _settle(new, step)
        stats = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("diff"),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)).alias("dm"),
        ).first()
        ranks = new.drop("old")
        dangling_mass = stats["dm"]
        if stats["diff"] < tol:
            break
    else:
        raise RuntimeError(f"ranks still changed by {stats['diff']} after {max_iter} steps")
    return ranks.select("node", "rank")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)``: the smallest node id reachable over undirected edges.

    Minimum-label propagation: every round each node takes the smallest
    label among itself and its neighbours, until no label changes.
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).distinct()
    und = e.union(e.select("b", "a")).where(F.col("a") != F.col("b")).distinct().cache()
    nodes = e.select(F.col("a").alias("node")).union(e.select(F.col("b").alias("node"))).distinct()
    labels = _settle(nodes.withColumn("label", F.col("node")), 0)
    for step in count(1):
        seen = und.join(labels.select(F.col("node").alias("a"), "label"), "a").groupBy(F.col("b").alias("node")).agg(
            F.min("label").alias("m")
        )
        new = labels.join(seen, "node", "left").select(
            "node",
            F.least("label", F.coalesce("m", F.col("label"))).alias("label"),
            (F.coalesce("m", F.col("label")) < F.col("label")).alias("changed"),
        )
        new = _settle(new, step)
        settled = new.where("changed").isEmpty()
        labels = new.drop("changed")
        if settled:
            break
    return labels.select("node", F.col("label").alias("component"))
