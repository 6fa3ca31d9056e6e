"""Reports on overlapping trips against their reference SQL."""

from __future__ import annotations

import pytest

from cartload.plans import occupancy
from tests.conftest import data_dir
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name, sql",
    [("trips_under_way", occupancy.TRIPS_UNDER_WAY_SQL), ("poolable_trips", occupancy.POOLABLE_TRIPS_SQL)],
)
def test_matches_sql(spark, name, sql, scale):
    folder = data_dir(scale)
    assert assert_same_rows(getattr(occupancy, name)(spark, folder), folder, sql) > 0
