"""Boundary rows and small vectors for the calendar, cleaning, join and histogram rules."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridepulse.functions import day_name, duration_minutes, equal_width_bin, hour_of_day, is_weekend
from ridepulse.operators import demand as D
from ridepulse.operators.cleaning import DEFAULT_RULES, clean, rejects
from ridepulse.operators.distributions import histogram
from ridepulse.operators.enrich import enrich_trips, join_zones
from ridepulse.operators.stats import summary
from ridepulse.sources import TripSchemaError, conform_trip_file, null_missing_tokens, read_zone_lookup
from ridepulse.sources.trips import parse_request_times

TRIP_SCHEMA = (
    "trip_id int, request_datetime timestamp_ntz, PULocationID bigint, trip_miles double, "
    "trip_time bigint, base_passenger_fare double"
)

# Nine made-up trips sitting on every limit of the rules.
BOUNDARY_TRIPS = [
    (1, dt.datetime(2024, 1, 5, 23, 59, 59), 1, 49.99, 10859, 149.99),
    (2, dt.datetime(2024, 1, 6, 0, 0, 0), 1, 50.0, 600, 20.0),
    (3, dt.datetime(2024, 1, 7, 23, 0, 0), 2, 3.0, 10860, 20.0),
    (4, dt.datetime(2024, 1, 8, 8, 0, 0), 2, 3.0, 600, 150.0),
    (5, dt.datetime(2024, 2, 29, 8, 0, 0), 3, 3.0, 600, 0.0),
    (6, dt.datetime(2023, 12, 31, 23, 55, 0), 999, 0.0, -1, 5.0),
    (7, dt.datetime(2024, 3, 1, 0, 5, 0), None, None, 59, 5.0),
    (8, None, 1, 1.0, 60, 5.0),
    (9, dt.datetime(2024, 1, 8, 8, 30, 0), 1, float("nan"), 600, 5.0),
]


@pytest.fixture(scope="module")
def trips(spark):
    return spark.createDataFrame(BOUNDARY_TRIPS, TRIP_SCHEMA)


@pytest.fixture(scope="module")
def zones(spark):
    return spark.createDataFrame(
        [(1, "North", "Alpha", "Core"), (2, "South", "Beta", "Core"), (3, "N/A", "Gamma", "Core")],
        "LocationID bigint, Borough string, Zone string, service_zone string",
    )


def _by_id(df, col):
    return {r.trip_id: r[col] for r in df.select("trip_id", col).collect()}


def test_whole_minutes_round_down(trips):
    got = _by_id(trips.withColumn("m", duration_minutes(F.col("trip_time"))), "m")
    assert [got[i] for i in range(1, 10)] == [180, 10, 181, 10, 10, -1, 0, 1, 10]


def test_weekend_flag_and_names(trips):
    flags = _by_id(trips.withColumn("w", is_weekend(F.col("request_datetime"))), "w")
    assert {i for i, v in flags.items() if v} == {2, 3, 6}
    names = _by_id(trips.withColumn("n", day_name(F.col("request_datetime"))), "n")
    assert names[1] == "Friday" and names[2] == "Saturday" and names[8] is None


def test_cleaning_keeps_and_rejects(trips):
    assert sorted(r.trip_id for r in clean(trips).collect()) == [1, 6, 8]
    reasons = {r.trip_id: r.reject_reason for r in rejects(trips).collect()}
    assert reasons == {2: "distance", 3: "duration", 4: "fare", 5: "fare", 7: "distance", 9: "distance"}
    assert clean(clean(trips)).count() == clean(trips).count()


def test_day_of_week_counts_always_seven(trips):
    rows = D.day_of_week_demand(trips).orderBy("day_index").collect()
    assert [r.trips for r in rows] == [2, 0, 0, 1, 2, 1, 2]


def test_month_counts(trips):
    got = {r.month_start: r.trips for r in D.monthly_demand(trips).collect()}
    assert got == {dt.date(2023, 12, 1): 1, dt.date(2024, 1, 1): 5, dt.date(2024, 2, 1): 1, dt.date(2024, 3, 1): 1}


def test_zone_join_null_key_and_fan_out(spark, trips, zones):
    lookup = null_missing_tokens(zones)
    counts = {r.Borough: r.trips for r in D.borough_demand(enrich_trips(trips, lookup)).collect()}
    assert counts == {"North": 4, "South": 2}
    assert join_zones(trips, lookup).count() == 9
    doubled = lookup.unionByName(spark.createDataFrame([(2, "South", "Beta2", "Core")], lookup.schema))
    assert join_zones(trips, doubled).count() == 11
    with_null = lookup.unionByName(spark.createDataFrame([(None, "East", "Nowhere", "Core")], lookup.schema))
    matched = join_zones(trips, with_null).where("trip_id = 7").select("Zone").first()
    assert matched.Zone == "Nowhere"


def test_missing_tokens_are_exact(spark):
    # made-up lookup values: tokens, near-tokens with spaces or other case, and plain text
    df = spark.createDataFrame(
        [("N/A",), (" N/A",), ("NA",), ("Unknown",), ("NV",), ("",), ("nan",), ("Eastport ",), (None,)], "v string"
    )
    got = [r.v for r in null_missing_tokens(df).collect()]
    assert got == [None, " N/A", None, "Unknown", "NV", None, None, "Eastport ", None]


def test_csv_lookup_reads_tokens_as_null(spark):
    folder = tempfile.mkdtemp(prefix="lookup-")
    path = os.path.join(folder, "zones.csv")
    with open(path, "w") as f:
        f.write('LocationID,Borough,Zone\n1,North,Alpha\n2,South,"Beta, West"\n3,N/A,Gamma\n4,,NA\n')
    rows = read_zone_lookup(spark, path).orderBy("LocationID").collect()
    assert [(r.LocationID, r.Borough, r.Zone) for r in rows] == [
        (1, "North", "Alpha"), (2, "South", "Beta, West"), (3, None, "Gamma"), (4, None, None)
    ]


def test_required_columns_are_checked(spark):
    missing = spark.createDataFrame([(1, 2.0)], "PULocationID bigint, trip_miles double")
    with pytest.raises(TripSchemaError):
        conform_trip_file(missing, "bad")
    texty = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1), 1, 1.0, "x", 1.0)],
        "request_datetime timestamp_ntz, PULocationID bigint, trip_miles double, trip_time string, base_passenger_fare double",
    )
    with pytest.raises(TripSchemaError):
        conform_trip_file(texty, "bad")
    narrow = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1), 1, 1.0, 60, 1.0)],
        "request_datetime timestamp_ntz, PULocationID bigint, trip_miles double, trip_time int, base_passenger_fare double",
    )
    assert dict(conform_trip_file(narrow).dtypes)["trip_time"] == "bigint"


def test_hour_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30),)], "ts timestamp_ntz")
        assert df.select(hour_of_day("ts").alias("h")).first().h == 2
        assert D.hourly_demand(df.withColumnRenamed("ts", "request_datetime")).first().hour == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def _numpy_counts(values, bins=50, lo=None, hi=None):
    counts, edges = np.histogram(values, bins=bins, range=(lo, hi) if lo is not None else None)
    return list(counts), edges


def test_histogram_matches_numpy_on_grid(spark):
    values = [round(i * 0.01, 2) for i in range(501)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,), (float("nan"),)], "x double")
    rows = histogram(df, {"x": (F.col("x"), None)}, 50).orderBy("bin").collect()
    want, edges = _numpy_counts(values)
    assert [r.n for r in rows] == want
    assert np.allclose([r.lo for r in rows], edges[:-1]) and np.allclose([r.hi for r in rows], edges[1:])


def test_histogram_constant_and_empty(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    rows = histogram(df, {"c": (F.col("x"), None), "e": (F.col("x"), F.lit(False))}, 50).collect()
    const = sorted((r for r in rows if r.series == "c"), key=lambda r: r.bin)
    empty = sorted((r for r in rows if r.series == "e"), key=lambda r: r.bin)
    assert const[0].lo == 4.5 and const[-1].hi == 5.5 and sum(r.n for r in const) == 2
    assert empty[0].lo == 0.0 and empty[-1].hi == 1.0 and sum(r.n for r in empty) == 0 and len(empty) == 50


def test_bin_expression_matches_numpy_random(spark):
    rng = np.random.default_rng(3)
    values = np.round(rng.gamma(2.0, 3.0, 4000), 3)
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    lo, hi = float(values.min()), float(values.max())
    got = df.select(equal_width_bin("x", F.lit(lo), F.lit(hi), 50).alias("b")).groupBy("b").count().collect()
    counts = [0] * 50
    for r in got:
        counts[r.b] = r["count"]
    assert counts == _numpy_counts(values, 50, lo, hi)[0]


def test_summary_small_vectors(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "trips bigint")
    r = summary(df, "trips").first()
    assert (r.p25, r.p50, r.p75) == (1.75, 2.5, 4.75)
    assert abs(r.std - 4.082483) < 1e-6
    one = summary(spark.createDataFrame([(7,)], "trips bigint"), "trips").first()
    assert one.std is None and one.days == 1


def test_rules_are_parameters(trips):
    from ridepulse.operators.cleaning import CleaningRules

    loose = CleaningRules(max_miles=60.0, max_minutes=200, min_fare=-1.0, max_fare=200.0)
    assert sorted(r.trip_id for r in clean(trips, loose).collect()) == [1, 2, 3, 4, 5, 6, 8]
    assert DEFAULT_RULES.max_miles == 50.0


def test_text_request_time_is_parsed_and_bad_text_fails(spark):
    good = spark.createDataFrame(
        [("2024-01-06 00:00:00", 1, 1.0, 60, 5.0)],
        "request_datetime string, PULocationID bigint, trip_miles double, trip_time bigint, base_passenger_fare double",
    )
    with pytest.raises(TripSchemaError):
        conform_trip_file(good)
    row = conform_trip_file(parse_request_times(good)).first()
    assert row.request_datetime == dt.datetime(2024, 1, 6)
    bad = spark.createDataFrame([("x", 1, 1.0, 60, 5.0)], good.schema)
    with pytest.raises(Exception):
        conform_trip_file(parse_request_times(bad)).collect()


def test_day_type_and_month_filters(trips):
    assert sorted(r.trip_id for r in D.filter_day_type(trips, True).collect()) == [2, 3, 6]
    assert sorted(r.trip_id for r in D.filter_month(trips, 2).collect()) == [5]
    keys = [r.month_start for r in D.sorted_by_key(D.monthly_demand(trips), "month_start").collect()]
    assert keys == sorted(keys)
