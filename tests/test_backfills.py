"""Backfills of Parquet months and backfills that stop at a broken month."""

import os

from pyspark.sql import functions as F

from cartload.plans import jobs
from cartload.sinks.tables import Target


def test_parquet_months_are_numbered_over_their_files(spark, work_dir):
    root, target = f"{work_dir}/parquet-months", Target("parquet_months")
    sizes = {(1, "a"): 3, (1, "b"): 0, (1, "c"): 70, (2, "a"): 5}
    for (month, part), n in sizes.items():
        rows = spark.range(n).select((F.col("id") * 10 + month).alias("value"), F.lit(part).alias("Part"))
        folder = f"{root}/{part}{month}"
        rows.coalesce(1).write.parquet(folder)
        written = next(name for name in os.listdir(folder) if name.startswith("part-"))
        os.rename(f"{folder}/{written}", f"{folder}/green_tripdata_2024-{month:02d}.parquet")
    for months in (None, [(2024, 1)]):
        table = jobs.backfill_parquet_months(spark, root, target, months)
        rows = table.orderBy("file_month", "index").collect()
        assert [(r["file_month"], r["index"]) for r in rows] == [(1, i) for i in range(73)] + [(2, i) for i in range(5)]
        assert [(r["Part"], r["value"]) for r in rows[:4]] == [("a", 1), ("a", 11), ("a", 21), ("c", 1)]
        assert rows[72]["value"] == 691
