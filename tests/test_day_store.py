"""A day-partitioned store: loads that break off or come again, and compaction."""

import pytest
from pyspark.sql import functions as F

from cartload.sinks.day_store import append_load, compact_store, finished_loads, read_store


def trips(spark, load: int, n: int = 500):
    """Made-up rows over three days, one of them hot, with repetitions; some have no day."""
    day = F.expr("CASE WHEN id % 10 < 7 THEN DATE'2024-01-01' WHEN id % 10 = 9 THEN NULL ELSE date_add(DATE'2024-01-02', int(id % 2)) END")
    return spark.range(0, n, 1, 4).select(F.lit(load).alias("load"), (F.col("id") % 50).alias("value"), day.alias("day"))


def rows(frame):
    return sorted(map(str, frame.collect()))


def test_loads_arrive_once(spark, work_dir):
    store = f"{work_dir}/store-once"
    breaks = F.when(F.col("value") == 49, F.raise_error("broken off").cast("bigint")).otherwise(F.col("value"))
    for load in range(3):
        good = trips(spark, load)
        with pytest.raises(Exception, match="broken off"):
            append_load(good.withColumn("value", breaks), f"load {load}", store, "day")
        assert append_load(good, f"load {load}", store, "day") == 500
        assert append_load(good.orderBy(F.desc("value")), f"load {load}", store, "day") == 0
    assert rows(read_store(spark, store, "day")) == rows(trips(spark, 0).union(trips(spark, 1)).union(trips(spark, 2)))
    assert {tuple(r) for r in finished_loads(spark, store).collect()} == {(f"load {i}", 500) for i in range(3)}


def test_compaction_keeps_rows_and_makes_few_files(spark, work_dir):
    store = f"{work_dir}/store-compact"
    for load in range(4):
        append_load(trips(spark, load), str(load), store, "day")
    before = rows(read_store(spark, store, "day"))
    report = {r["day"]: r for r in compact_store(spark, store, "day", most_rows=300).collect()}
    assert all(r["files_before"] == 4 and r["files_after"] == -(-r["n_rows"] // 300) for r in report.values())
    assert append_load(trips(spark, 3), "3", store, "day") == 0
    table = read_store(spark, store, "day", "data_file")
    assert rows(table.drop("data_file")) == before
    files = table.groupBy("day").agg(F.countDistinct("data_file").alias("n")).collect()
    assert {r["day"]: r["n"] for r in files} == {day: r["files_after"] for day, r in report.items()}
    assert table.groupBy("data_file").count().agg(F.max("count")).first()[0] <= 300

    again = compact_store(spark, store, "day", most_rows=300).collect()
    assert all(r["files_before"] == r["files_after"] for r in again)
    append_load(trips(spark, 9, 10), "late", store, "day")
    compact_store(spark, store, "day", most_rows=300)
    assert rows(read_store(spark, store, "day")) == sorted(before + rows(trips(spark, 9, 10)))
