"""Property checks on generated inputs: histograms equal numpy's, counts add up,
cleaning is idempotent."""

from __future__ import annotations

import datetime as dt

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridepulse.operators import demand as D
from ridepulse.operators.cleaning import clean
from ridepulse.operators.distributions import histogram

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.lists(
    st.one_of(st.none(), st.floats(min_value=-1e4, max_value=1e4, allow_nan=False), st.just(float("nan"))),
    min_size=0,
    max_size=60,
)


@SETTINGS
@given(xs=values, bins=st.integers(min_value=1, max_value=60))
def test_histogram_equals_numpy(spark, xs, bins):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    rows = histogram(df, {"x": (F.col("x"), None)}, bins).orderBy("bin").collect()
    finite = np.array([x for x in xs if x is not None and not np.isnan(x)], dtype=float)
    if len(finite) == 0:
        lo, hi = 0.0, 1.0
    elif finite.min() == finite.max():
        lo, hi = finite.min() - 0.5, finite.max() + 0.5
    else:
        lo, hi = finite.min(), finite.max()
    want, _ = np.histogram(finite, bins=bins, range=(lo, hi))
    assert [r.n for r in rows] == list(want)


times = st.lists(
    st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2023, 12, 25), max_value=dt.datetime(2024, 3, 5))),
    min_size=0,
    max_size=80,
)


@SETTINGS
@given(ts=times)
def test_counts_add_up(spark, ts):
    df = spark.createDataFrame([(t,) for t in ts], "request_datetime timestamp_ntz")
    known = sum(1 for t in ts if t is not None)
    assert sum(r.trips for r in D.daily_demand(df).collect()) == known
    assert sum(r.trips for r in D.hourly_demand(df).collect()) == known
    dow = D.day_of_week_demand(df).orderBy("day_index").collect()
    assert [r.trips for r in dow] == [sum(1 for t in ts if t is not None and t.weekday() == i) for i in range(7)]
    we = {r.hour: r.trips for r in D.weekend_hourly_demand(df).collect()}
    assert sum(we.values()) == sum(1 for t in ts if t is not None and t.weekday() >= 5)


trips = st.lists(
    st.tuples(
        st.one_of(st.none(), st.just(float("nan")), st.just(50.0), st.floats(min_value=-5, max_value=80)),
        st.one_of(st.none(), st.just(10859), st.just(10860), st.integers(min_value=-5, max_value=20000)),
        st.one_of(st.none(), st.just(float("nan")), st.just(150.0), st.just(0.0), st.floats(min_value=-20, max_value=200)),
    ),
    max_size=60,
)


@SETTINGS
@given(rows=trips)
def test_cleaning_is_idempotent_and_exact(spark, rows):
    df = spark.createDataFrame(rows, "trip_miles double, trip_time bigint, base_passenger_fare double")
    once = clean(df)
    assert clean(once).count() == once.count()

    def keep(m, t, f):
        ok_m = m is not None and not np.isnan(m) and m < 50
        ok_t = t is not None and t // 60 <= 180
        ok_f = f is not None and not np.isnan(f) and 0 < f < 150
        return ok_m and ok_t and ok_f

    assert once.count() == sum(1 for r in rows if keep(*r))
