"""Physical-plan checks: JVM-side expressions, partial top-k, pruned scans, small broadcasts."""

from __future__ import annotations

import contextlib
import io

import pytest

from cartload.plans import audits, reports
from tests.conftest import data_dir

REPORTS = [
    "trips_per_day", "trip_distance_bands", "longest_trip_per_day", "top_pickup_zones_by_revenue",
    "top_tip_dropoff_zone", "zone_pair_flows", "borough_monthly_revenue", "payment_type_mix",
    "hourly_demand_by_zone", "trip_duration_by_zone", "fare_per_mile_by_ratecode", "vendor_monthly_summary",
    "airport_trips_daily", "congestion_surcharge_by_month", "rolling_7day_zone_trips", "top_fares_per_zone_day",
    "yellow_green_daily_counts", "revenue_rollup_borough_zone", "passenger_count_distribution",
    "store_and_fwd_share", "approx_distinct_routes", "fare_quantiles", "top_routes", "sample_trips_by_month",
    "column_profile", "union_taxi_services", "out_of_month_rows", "unknown_zone_trips", "flag_trip_anomalies",
    "enrich_trips_with_zones", "dedupe_trips", "zone_lookup_issues", "file_duplicate_rates",
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm(spark, name):
    plan = _plan(getattr(reports, name)(spark, data_dir("sf0.01")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan, (name, marker)


@pytest.mark.parametrize("name", ["top_fares_per_zone_day", "longest_trip_per_day", "top_tip_dropoff_zone", "top_routes"])
def test_top_k_limits_before_the_shuffle(spark, name):
    plan = _plan(getattr(reports, name)(spark, data_dir("sf0.01")))
    assert plan.count("WindowGroupLimit") >= 2, name


@pytest.mark.parametrize("name", ["borough_monthly_revenue", "revenue_rollup_borough_zone"])
def test_zone_lookup_is_broadcast(spark, name):
    plan = _plan(getattr(reports, name)(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan, name


def test_enrichment_broadcasts_the_lookup(spark):
    tables = data_dir("sf0.01")
    df = reports.enriched_trips(reports.yellow(spark, tables), reports.zones(spark, tables))
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(reports.trips_per_day(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,trip_distance:double,total_amount:double>" in plan


def test_dedupe_uses_hash_aggregation(spark):
    plan = _plan(reports.deduplicated_trips(reports.yellow(spark, data_dir("sf0.01"))))
    assert "SortAggregate" not in plan


def test_line_audits_stay_in_the_jvm(spark):
    plan = _plan(audits.normalize_nulls(spark, data_dir("sf0.01")))
    assert "Python" not in plan
