"""Reports against their reference SQL, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from cartload.plans import reports
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CASES = [
    ("trips_per_day", reports.TRIPS_PER_DAY_SQL),
    ("trip_distance_bands", reports.TRIP_DISTANCE_BANDS_SQL),
    ("longest_trip_per_day", reports.LONGEST_TRIP_PER_DAY_SQL),
    ("top_pickup_zones_by_revenue", reports.TOP_PICKUP_ZONES_BY_REVENUE_SQL),
    ("top_tip_dropoff_zone", reports.TOP_TIP_DROPOFF_ZONE_SQL),
    ("zone_pair_flows", reports.ZONE_PAIR_FLOWS_SQL),
    ("borough_monthly_revenue", reports.BOROUGH_MONTHLY_REVENUE_SQL),
    ("payment_type_mix", reports.PAYMENT_TYPE_MIX_SQL),
    ("hourly_demand_by_zone", reports.HOURLY_DEMAND_BY_ZONE_SQL),
    ("trip_duration_by_zone", reports.TRIP_DURATION_BY_ZONE_SQL),
    ("fare_per_mile_by_ratecode", reports.FARE_PER_MILE_BY_RATECODE_SQL),
    ("vendor_monthly_summary", reports.VENDOR_MONTHLY_SUMMARY_SQL),
    ("airport_trips_daily", reports.AIRPORT_TRIPS_DAILY_SQL),
    ("congestion_surcharge_by_month", reports.CONGESTION_SURCHARGE_BY_MONTH_SQL),
    ("rolling_7day_zone_trips", reports.ROLLING_7DAY_ZONE_TRIPS_SQL),
    ("top_fares_per_zone_day", reports.TOP_FARES_PER_ZONE_DAY_SQL),
    ("yellow_green_daily_counts", reports.YELLOW_GREEN_DAILY_COUNTS_SQL),
    ("revenue_rollup_borough_zone", reports.REVENUE_ROLLUP_BOROUGH_ZONE_SQL),
    ("passenger_count_distribution", reports.PASSENGER_COUNT_DISTRIBUTION_SQL),
    ("store_and_fwd_share", reports.STORE_AND_FWD_SHARE_SQL),
    ("top_routes", reports.TOP_ROUTES_SQL),
    ("union_taxi_services", reports.UNION_TAXI_SERVICES_SQL),
    ("out_of_month_rows", reports.OUT_OF_MONTH_ROWS_SQL),
    ("unknown_zone_trips", reports.UNKNOWN_ZONE_TRIPS_SQL),
    ("flag_trip_anomalies", reports.FLAG_TRIP_ANOMALIES_SQL),
    ("enrich_trips_with_zones", reports.ENRICH_TRIPS_WITH_ZONES_SQL),
    ("dedupe_trips", reports.DEDUPE_TRIPS_SQL),
    ("zone_lookup_issues", reports.ZONE_LOOKUP_ISSUES_SQL),
    ("file_duplicate_rates", reports.FILE_DUPLICATE_RATES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, name, sql, scale):
    tables = data_dir(scale)
    df = getattr(reports, name)(spark, tables)
    assert_same_rows(df, tables, sql)
