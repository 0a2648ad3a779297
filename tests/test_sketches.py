"""Approximate jobs stay within their stated error against exact answers."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from ridepulse.plans import sketches


def _trips(base):
    return pd.concat([pd.read_parquet(f"{base}/trips_jan.parquet"), pd.read_parquet(f"{base}/trips_feb.parquet")])


def _rank_ok(values, value, p, tol):
    v = np.sort(values)
    n = len(v)
    lo = np.searchsorted(v, value, "left") + 1
    hi = np.searchsorted(v, value, "right")
    target = math.ceil(p * n)
    return value in set(v) and lo - tol <= target <= hi + tol


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_tail_quantiles(spark, request, folder):
    base = request.getfixturevalue(folder)
    t = _trips(base)
    measures = {
        "trip_miles": t["trip_miles"].dropna().to_numpy(),
        "trip_duration": np.floor(t["trip_time"].dropna() / 60).to_numpy(),
    }
    for r in sketches.approx_tail_quantiles(spark, base).collect():
        vals = measures[r.measure]
        assert _rank_ok(vals, r.value, r.p, 0.001 * len(vals))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_daily_active_zones(spark, request, folder):
    base = request.getfixturevalue(folder)
    t = _trips(base).dropna(subset=["request_datetime"])
    t["date"] = t["request_datetime"].dt.date
    exact = t.groupby("date").agg(trips=("date", "size"), zones=("PULocationID", "nunique"))
    got = {r.date: r for r in sketches.approx_daily_active_zones(spark, base).collect()}
    assert set(got) == set(exact.index)
    for d, row in exact.iterrows():
        g = got[d]
        assert g.trips == row.trips
        tol = 1 if row.zones < 20 else 0.05 * row.zones
        assert abs(g.zones_estimate - row.zones) <= tol


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_busiest_zones(spark, request, folder):
    base = request.getfixturevalue(folder)
    t = _trips(base).dropna(subset=["PULocationID"])
    n = len(t)
    exact = t.groupby("PULocationID").size()
    got = {r.PULocationID: r.trips_estimate for r in sketches.approx_busiest_zones(spark, base).collect()}
    assert set(exact[exact >= 0.01 * n].index) <= set(got)
    assert not any(exact[z] < 0.005 * n for z in got)
    assert all(abs(got[z] - exact[z]) <= 0.001 * n for z in got)
    assert 161 in got


def test_approx_zone_fare_quantiles(spark, sf001):
    t = _trips(sf001)
    keep = (
        (t.trip_miles < 50) & (np.floor(t.trip_time / 60) <= 180)
        & (t.base_passenger_fare > 0) & (t.base_passenger_fare < 150) & t.PULocationID.notna()
    )
    c = t[keep]
    groups = {z: g.base_passenger_fare.to_numpy() for z, g in c.groupby("PULocationID")}
    rows = sketches.approx_zone_fare_quantiles(spark, sf001).collect()
    assert {r.PULocationID for r in rows} == set(groups)
    for r in rows:
        v = groups[r.PULocationID]
        assert r.trips == len(v)
        assert _rank_ok(v, r.fare_p50, 0.5, 0.01 * len(v) + 1)
        assert _rank_ok(v, r.fare_p90, 0.9, 0.01 * len(v) + 1)
