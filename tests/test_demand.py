"""Demand jobs agree with plain SQL over the same tables, on clean and odd data."""

from __future__ import annotations

import pytest

from ridepulse.plans import demand, demand_sql
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    ("daily_demand", demand_sql.DAILY_DEMAND_SQL),
    ("hourly_demand", demand_sql.HOURLY_DEMAND_SQL),
    ("day_of_week_demand", demand_sql.DAY_OF_WEEK_DEMAND_SQL),
    ("monthly_demand", demand_sql.MONTHLY_DEMAND_SQL),
    ("weekend_hourly_demand", demand_sql.WEEKEND_HOURLY_DEMAND_SQL),
    ("weekday_hourly_demand", demand_sql.WEEKDAY_HOURLY_DEMAND_SQL),
    ("borough_demand", demand_sql.BOROUGH_DEMAND_SQL),
    ("month_number_demand", demand_sql.MONTH_NUMBER_DEMAND_SQL),
    ("daily_demand_by_month", demand_sql.DAILY_DEMAND_BY_MONTH_SQL),
    ("duration_frequency", demand_sql.DURATION_FREQUENCY_SQL),
    ("distance_frequency", demand_sql.DISTANCE_FREQUENCY_SQL),
    ("hour_of_week_demand", demand_sql.HOUR_OF_WEEK_DEMAND_SQL),
    ("day_type_hourly_mean", demand_sql.DAY_TYPE_HOURLY_MEAN_SQL),
    ("daily_demand_trend", demand_sql.DAILY_DEMAND_TREND_SQL),
    ("zone_hourly_demand", demand_sql.ZONE_HOURLY_DEMAND_SQL),
    ("zone_hourly_series", demand_sql.ZONE_HOURLY_SERIES_SQL),
    ("licensee_monthly_share", demand_sql.LICENSEE_MONTHLY_SHARE_SQL),
    ("monthly_share", demand_sql.MONTHLY_SHARE_SQL),
    ("peak_hours", demand_sql.PEAK_HOURS_SQL),
    ("short_trip_share", demand_sql.SHORT_TRIP_SHARE_SQL),
    ("out_of_period", demand_sql.OUT_OF_PERIOD_SQL),
    ("top_zones", demand_sql.TOP_ZONES_SQL),
    ("borough_hourly_day_type_demand", demand_sql.BOROUGH_HOURLY_DAY_TYPE_DEMAND_SQL),
    ("od_borough_flows", demand_sql.OD_BOROUGH_FLOWS_SQL),
    ("driver_pay_share", demand_sql.DRIVER_PAY_SHARE_SQL),
    ("zone_share_shift", demand_sql.ZONE_SHARE_SHIFT_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_demand_matches_sql(spark, request, folder, name, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(getattr(demand, name)(spark, base), duckdb_rows(base, sql))


def test_weekend_plus_weekday_is_hourly(spark, odd):
    hourly = {r.hour: r.trips for r in demand.hourly_demand(spark, odd).collect()}
    we = {r.hour: r.trips for r in demand.weekend_hourly_demand(spark, odd).collect()}
    wd = {r.hour: r.trips for r in demand.weekday_hourly_demand(spark, odd).collect()}
    assert hourly == {h: we.get(h, 0) + wd.get(h, 0) for h in hourly}


def test_speed_profile_against_pandas(spark, sf001):
    import math

    import numpy as np
    import pandas as pd

    t = pd.concat([pd.read_parquet(f"{sf001}/trips_jan.parquet"), pd.read_parquet(f"{sf001}/trips_feb.parquet")])
    keep = (
        t.request_datetime.notna() & (t.trip_time > 0) & (t.trip_time < 10860) & (t.trip_miles < 50)
        & (t.base_passenger_fare > 0) & (t.base_passenger_fare < 150)
    )
    k = t[keep].copy()
    k["speed"] = k.trip_miles / (k.trip_time / 3600.0)
    k["day_type"] = np.where(k.request_datetime.dt.dayofweek >= 5, "weekend", "weekday")
    k["hour"] = k.request_datetime.dt.hour
    groups = {key: g.speed.to_numpy() for key, g in k.groupby(["day_type", "hour"])}
    rows = demand.hourly_speed_profile(spark, sf001).collect()
    assert {(r.day_type, r.hour) for r in rows} == set(groups)
    for r in rows:
        v = np.sort(groups[(r.day_type, r.hour)])
        assert r.trips == len(v) and abs(r.mean_mph - v.mean()) < 1e-9 * max(1.0, v.mean())
        lo, hi = np.searchsorted(v, r.median_mph, "left") + 1, np.searchsorted(v, r.median_mph, "right")
        target = math.ceil(0.5 * len(v))
        assert lo - 1 <= target <= hi + 1
