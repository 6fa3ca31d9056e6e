"""Zone graphs built from trip flows of both services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.operators.graph import connected_components, pagerank
from cartload.plans.reports import green, yellow


def zone_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip counts per (pickup zone, dropoff zone) over yellow and green records.

    Each service is counted per pair before the union, so only pair counts
    are shuffled.
    """
    def pairs(df: DataFrame) -> DataFrame:
        return df.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")).agg(
            F.count(F.lit(1)).alias("weight")
        )

    both = pairs(yellow(spark, tables_dir)).unionByName(pairs(green(spark, tables_dir)))
    return both.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def zone_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of zones over trip flows weighted by trip counts."""
    ranks = pagerank(zone_flows(spark, tables_dir))
    return ranks.select(F.col("node").alias("location_id"), F.col("rank").alias("flow_rank"))


def zone_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of zones linked by at least one trip in either direction."""
    comp = connected_components(zone_flows(spark, tables_dir))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("location_id"), F.col("component").alias("component_id"), "component_size"
    )
