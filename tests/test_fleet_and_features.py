"""Running fleet totals, model features, odd days and record checks against direct computation."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from ridepulse.operators.anomalies import zone_demand_anomalies
from ridepulse.operators.features import demand_features
from ridepulse.operators.durations import fit_trip_time, predict_trip_time
from ridepulse.operators.fleet import trips_under_way, zone_vehicle_balance
from ridepulse.operators.validation import split_valid_trips

START, END = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 4)
HOUR = dt.timedelta(hours=1)
HOURS = [START + k * HOUR for k in range(72)]


def random_trips(n, seed, longest=100_000):
    rng = random.Random(seed)
    for _ in range(n):
        begun = START + dt.timedelta(seconds=rng.choice([rng.randint(-90_000, 270_000), 3600 * rng.randint(-2, 73)]))
        yield rng.choice("ab"), begun, begun + dt.timedelta(seconds=rng.choice([0, -60, 3600, rng.randint(1, longest)]))


def test_trips_under_way_match_a_count_at_every_moment(spark, tmp_path):
    trips = [*random_trips(300, 1), ("never", START, START)]
    schema = "name string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"
    found = trips_under_way(spark.createDataFrame(trips, schema), START, END, str(tmp_path / "changes"), by="name").collect()
    assert len(found) == 3 * 72
    for row in found:
        own = [(a, b) for name, a, b in trips if name == row.name and a < b]
        first, last = row.hour_start, row.hour_start + HOUR
        moments = [first, *(a for a, _ in own if first <= a < last)]
        assert row.peak_trips == max(sum(a <= m < b for a, b in own) for m in moments)
        time = sum((max(min(b, last) - max(a, first), dt.timedelta()) for a, b in own), dt.timedelta())
        assert abs(row.mean_trips - time / HOUR) < 1e-9 and row.mean_trips <= row.peak_trips


def test_balance_counts_each_side_in_its_own_hour(spark):
    rng = random.Random(2)
    zones = [None, 1, 2, 3]
    trips = [(rng.choice(zones), rng.choice(zones), a, b) for _, a, b in random_trips(300, 3)]
    schema = "PULocationID long, DOLocationID long, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"
    found = {(r.LocationID, r.hour_start): r for r in zone_vehicle_balance(spark.createDataFrame(trips, schema), START, END).collect()}
    for zone in zones[1:]:
        balance = 0
        for hour in HOURS:
            out = sum(p == zone and hour <= a < hour + HOUR for p, _, a, _ in trips)
            into = sum(d == zone and hour <= b < hour + HOUR for _, d, _, b in trips)
            balance = into - out + (balance if hour.hour else 0)
            row = found.pop((zone, hour), None)
            assert (row is None) == (out + into == 0)
            assert row is None or (row.departures, row.arrivals, row.net, row.day_balance) == (out, into, into - out, balance)
    assert not found


ZONES = [(1, "North"), (1, "East"), (2, " north "), (3, None)]
FETCH = "station_id long, area string, observed_at timestamp_ntz, retrieved_at timestamp_ntz, temperature_c double, precipitation_mm double, snowfall_cm double, wind_speed_kmh double"


def features(spark, requests, fetches, end=END):
    trips = spark.createDataFrame(requests, "PULocationID long, request_datetime timestamp_ntz")
    zones = spark.createDataFrame(ZONES, "LocationID long, Borough string")
    rows = demand_features(trips, zones, spark.createDataFrame(fetches, FETCH), START, end).collect()
    return {(r.PULocationID, r.hour_start): r.asDict() for r in rows}


def test_later_trips_and_fetches_change_no_earlier_features(spark):
    rng = random.Random(4)
    requests = [(rng.choice([1, 2, 3]), START + dt.timedelta(minutes=rng.randint(0, 72 * 60 - 1))) for _ in range(400)]
    requests += [(z, START) for z in (1, 2, 3)]
    fetches = []
    for k in range(150):
        observed = START + rng.randint(-5, 71) * HOUR
        fetched = observed + dt.timedelta(minutes=rng.randint(-30, 600))
        fetches.append((rng.choice([7, 8]), rng.choice(["NORTH ", "east", "west"]), observed, fetched, float(k), None, 0.0, 1.0))
    everything = features(spark, requests, fetches)
    cut = START + 30 * HOUR
    early = features(spark, [r for r in requests if r[1] < cut], [f for f in fetches if max(f[2:4]) <= cut])
    shared = [key for key in everything if key[1] <= cut]
    assert len(shared) == 3 * 31
    for key in shared:
        known, later = early[key], everything[key]
        assert {c: v for c, v in known.items() if c != "trips"} == {c: v for c, v in later.items() if c != "trips"}
    for (zone, hour), row in everything.items():
        area = {1: "east", 2: "north", 3: None}[zone]
        seen = [f for f in fetches if f[1].strip().lower() == area and max(f[2:4]) <= hour]
        best = max(seen, key=lambda f: (f[2], f[3], -f[0]), default=None)
        assert row["temperature_c"] == (best and best[4]) and row["observed_at"] == (best and best[2])
        assert row["lag_24h"] == (everything[zone, hour - 24 * HOUR]["trips"] if hour - 24 * HOUR >= START else None)


def test_odd_days_match_numpy(spark):
    rng = np.random.default_rng(5)
    days = [START + dt.timedelta(days=k) for k in range(30)]
    counts = {(z, d): int(rng.poisson(3 * z)) * (12 if rng.random() < 0.03 else 1) for z in (1, 2, 5) for d in days}
    trips = [(z, d + HOUR) for (z, d), n in counts.items() for _ in range(n)]
    rows = spark.createDataFrame([*trips, (None, START), (1, None)], "PULocationID long, request_datetime timestamp_ntz")
    found = zone_demand_anomalies(rows, START.date(), days[-1].date() + dt.timedelta(days=1), threshold=2.0).collect()
    assert len(found) == len(counts)
    for r in found:
        others = [n for (z, d), n in counts.items() if z == r.PULocationID and d.date() != r.date and d.weekday() == r.date.weekday()]
        expected = np.median(others)
        spread = max(1.4826 * np.median(np.abs(others - expected)), np.sqrt(expected + 1))
        assert r.expected == expected and abs(r.score - (r.trips - expected) / spread) < 1e-9
        assert r.unusual == (abs(r.score) >= 2) and r.trips == counts[r.PULocationID, dt.datetime.combine(r.date, dt.time())]


def test_each_record_is_either_valid_or_quarantined(spark, tmp_path):
    day = dt.datetime(2024, 1, 2, 12)
    minute = dt.timedelta(minutes=1)
    good = ("a", day, day + minute, day + 3 * minute, 1, 2.0, 120)
    bad = {
        ("request_time",): ("a", None, *good[2:]),
        ("pickup_zone",): (*good[:4], 9, 2.0, 120),
        ("distance",): (*good[:5], float("nan"), 120),
        ("time_order", "duration"): ("a", day, day + minute, day, *good[4:]),
        ("duration",): (*good[:6], 121),
        ("request_time", "pickup_zone", "distance"): ("a", START - minute, day, None, None, -1.0, None),
    }
    schema = "source_file string, request_datetime timestamp_ntz, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, PULocationID long, trip_miles double, trip_time long"
    rows = spark.createDataFrame([good, good, *bad.values()], schema)
    table = str(tmp_path / "trips")
    zones = spark.createDataFrame([(1,), (1,), (None,)], "LocationID long")
    counts = {(r.source_file, r.rule): (r["rows"], r.failed) for r in split_valid_trips(rows, zones, START, END, table, ["a", "b"]).collect()}
    stored = spark.read.parquet(table)
    assert stored.where("valid = 'true'").count() == 2
    assert sorted(tuple(r.failed_rules) for r in stored.where("valid = 'false'").collect()) == sorted(bad)
    assert stored.drop("valid", "failed_rules").exceptAll(rows).isEmpty() and stored.count() == rows.count()
    assert counts["a", "any"] == (8, 6) and counts["a", "duration"] == (8, 2) and counts["b", "any"] == (0, 0) and len(counts) == 12


def test_trip_times_are_learned_and_missing_values_get_one(spark):
    rng = random.Random(6)
    schema = (
        "request_datetime timestamp_ntz, PULocationID long, DOLocationID long, hvfhs_license_num string, trip_miles double, trip_time long, "
        "shared_request_flag string, access_a_ride_flag string, wav_request_flag string"
    )

    def trip(miles, zone=1, time=None):
        slow = 2.0 if zone == 2 else 1.0
        seconds = time if time is not None else int((200 + 150 * miles) * slow * rng.lognormvariate(0, 0.1))
        return (START + dt.timedelta(minutes=rng.randint(0, 4000)), zone, 3, "x", miles, seconds, "N", " ", "N")

    past = [trip(rng.uniform(0.5, 20), rng.choice([1, 2])) for _ in range(3000)] + [trip(5.0, time=0), trip(5.0, time=10_000)] * 20
    model = fit_trip_time(spark.createDataFrame(past, schema))
    asked = [(START, zone, 3, "x", miles, 0, "N", " ", "N") for zone in (1, 2) for miles in (1.0, 5.0, 15.0)]
    unknown = [(None,) * 4 + (miles, None, None, None, None) for miles in (5.0, 0.0, None)]
    rows = predict_trip_time(spark.createDataFrame([*asked, asked[0], *unknown], schema), model).collect()
    for row, (zone, miles) in zip(rows, [(z, m) for z in (1, 2) for m in (1.0, 5.0, 15.0)]):
        assert abs(row.predicted_time / ((200 + 150 * miles) * zone) - 1) < 0.15
    assert rows[6].predicted_time == rows[0].predicted_time
    assert all(0 <= r.predicted_time < 1e5 for r in rows)
