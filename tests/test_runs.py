"""Runs that write tables: reruns replace, checks fail early, streams resume."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from ridepulse.operators.cleaning import CleaningRules
from ridepulse.plans import demand, quality, runs, streams
from ridepulse.plans.common import load_trips, load_zones
from ridepulse.operators.enrich import ENRICHED_COLUMNS, enrich_trips
from ridepulse.sources import TripSchemaError, table_path
from ridepulse.streaming import jobs as J
from ridepulse.streaming.sources import trip_stream


def test_ingest_rerun_replaces_rows(spark, sf001):
    table = tempfile.mkdtemp(prefix="ingest-") + "/trips"
    files = {n: table_path(sf001, n) for n in ("trips_jan", "trips_feb")}
    first = runs.ingest_trip_files(spark, files, table).count()
    again = runs.ingest_trip_files(spark, {"trips_jan": files["trips_jan"]}, table)
    assert again.count() == first == load_trips(spark, sf001).count()
    by_file = {r.source_file: r["count"] for r in again.groupBy("source_file").count().collect()}
    assert by_file == {"trips_jan": 13689, "trips_feb": 13311}
    cols = again.columns
    assert cols[-2:] == ["source_file", "month_start"] and "cbd_congestion_fee" in cols


def test_ingest_rejects_bad_file_before_writing(spark, sf001):
    folder = tempfile.mkdtemp(prefix="bad-")
    spark.read.parquet(table_path(sf001, "trips_jan")).drop("trip_miles").write.parquet(folder + "/bad.parquet")
    table = folder + "/trips"
    with pytest.raises(TripSchemaError):
        runs.ingest_trip_files(spark, {"bad": folder + "/bad.parquet", "trips_feb": table_path(sf001, "trips_feb")}, table)
    assert not os.path.exists(table)


def test_cleaning_split_is_complete(spark, odd):
    folder = tempfile.mkdtemp(prefix="clean-")
    enriched = enrich_trips(load_trips(spark, odd), load_zones(spark, odd)).select(*ENRICHED_COLUMNS)
    cleaned = runs.clean_trip_tables(enriched, "split", folder)
    reasons = {r.reject_reason: r["count"] for r in spark.table("split").groupBy("reject_reason").count().collect()}
    assert sum(reasons.values()) == enriched.count() and reasons["none"] == cleaned.count()
    assert set(reasons) <= {"none", "distance", "duration", "fare"}
    again = runs.clean_trip_tables(cleaned, "split_again", folder)
    assert again.count() == cleaned.count() == spark.table("split_again").count()
    strict = runs.clean_trip_tables(enriched, "strict", folder, CleaningRules(max_miles=10.0))
    assert strict.agg(F.max("trip_miles")).first()[0] < 10.0


def test_stream_ingest_resumes_without_doubling(spark, sf001):
    landing = tempfile.mkdtemp(prefix="landing-")
    shutil.copy(table_path(sf001, "trips_jan"), os.path.join(landing, "trips_jan.parquet"))
    folder = tempfile.mkdtemp(prefix="stream-")
    patterns = {"trips_jan": "trips_jan*.parquet", "trips_feb": "trips_feb*.parquet"}

    schemas = {"trips_feb": spark.read.parquet(table_path(sf001, "trips_feb")).schema}

    def run():
        q = J.append_to_table(trip_stream(spark, landing, patterns, schemas=schemas), folder + "/trips", folder + "/checkpoint")
        J.run_to_end(q)
        return spark.read.parquet(folder + "/trips")

    assert run().count() == 13689
    assert run().count() == 13689
    shutil.copy(table_path(sf001, "trips_feb"), os.path.join(landing, "trips_feb.parquet"))
    assert run().count() == 13689 + 13311


def test_stream_dedup_equals_batch_dedup(spark, odd):
    stream_rows = streams.stream_trip_dedup(spark, odd)
    batch = quality.trip_dedup(spark, odd).select(*stream_rows.columns)
    assert stream_rows.count() == quality.trip_dedup(spark, odd).count()
    assert stream_rows.exceptAll(batch).count() == 0 and batch.exceptAll(stream_rows).count() == 0


def test_stream_weather_equals_batch(spark, odd):
    s = streams.stream_weather_upsert(spark, odd)
    b = quality.weather_latest(spark, odd).select(*s.columns)
    assert s.exceptAll(b).count() == 0 and b.exceptAll(s).count() == 0


def test_stream_dedup_restart_emits_nothing_new(spark, odd):
    folder = tempfile.mkdtemp(prefix="dedup-")

    def run():
        unique = J.drop_repeated_records(trip_stream(spark, odd, source_column=None))
        J.run_to_end(J.append_to_table(unique, folder + "/trips", folder + "/checkpoint"))
        return spark.read.parquet(folder + "/trips").count()

    first = run()
    assert run() == first == quality.trip_dedup(spark, odd).count()


def test_stream_totals_restart_keeps_totals(spark, odd):
    folder = tempfile.mkdtemp(prefix="totals-")

    def run():
        return {r.Borough: r.trips for r in streams.update_borough_totals(spark, odd, load_zones(spark, odd), folder).collect()}

    first = run()
    assert run() == first == {r.Borough: r.trips for r in demand.borough_demand(spark, odd).collect()}


def test_small_batch_rewrites_only_its_dates(spark, tmp_path):
    landing, folder = str(tmp_path), str(tmp_path / "run")
    schema = "request_datetime timestamp_ntz, PULocationID long, trip_miles double, trip_time long, base_passenger_fare double"

    def land(*days):
        rows = spark.createDataFrame([(dt.datetime(2024, 1, day, 5), 7, 1.0, 60, 9.0) for day in days], schema)
        rows.write.mode("append").parquet(landing + "/trips_jan.parquet")

    def run():
        return {r.window_start.day: r.trips for r in streams.update_zone_hours(spark, landing, folder).collect()}

    def files():
        return {f.parent.name: f.name for f in (tmp_path / "run/counts").glob("part=*/*.parquet")}

    spark.createDataFrame([], schema).write.parquet(landing + "/trips_feb.parquet")
    land(1, 1, 2)
    assert run() == {1: 2, 2: 1}
    before = files()
    land(2, 3)
    assert run() == {1: 2, 2: 2, 3: 1} == run()
    assert {day for day, name in files().items() if before.get(day) != name} == {"part=2024-01-02", "part=2024-01-03"}
