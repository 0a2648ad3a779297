"""Streaming jobs over the table folder used as a landing folder.

Each job runs its stream until every file present has been processed
(available-now trigger), then returns the result table read back.  The
checkpoint and table folders are arguments of the reusable functions in
:mod:`ridepulse.streaming.jobs`; rerunning with the same folders resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.operators.writes import read_table
from ridepulse.functions import calendar_date
from ridepulse.plans.common import load_zones
from ridepulse.sources import run_folder
from ridepulse.streaming import jobs as J
from ridepulse.streaming.sources import trip_stream, weather_stream

INGEST_COLUMNS = (
    "source_file", "request_datetime", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID",
    "trip_miles", "trip_time", "base_passenger_fare", "hvfhs_license_num", "dispatching_base_num",
    "cbd_congestion_fee",
)

DEDUP_COLUMNS = (
    "request_datetime", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID", "trip_miles",
    "trip_time", "base_passenger_fare", "hvfhs_license_num", "dispatching_base_num", "driver_pay",
)

WEATHER_COLUMNS = (
    "station_id", "observed_at", "retrieved_at", "temperature_c", "precipitation_mm", "snowfall_cm",
    "wind_speed_kmh", "relative_humidity", "weather_code", "conditions",
)


def ingest_trip_stream(spark: SparkSession, landing: str, folder: str) -> DataFrame:
    """Append every landed trip row to ``folder``/trips; resumable via ``folder``/checkpoint."""
    query = J.append_to_table(trip_stream(spark, landing), folder + "/trips", folder + "/checkpoint")
    J.run_to_end(query)
    return spark.read.parquet(folder + "/trips")


def stream_trip_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip files ingested as a stream into one append-only table."""
    table = ingest_trip_stream(spark, base_dir, run_folder(spark, "stream_trip_ingest"))
    return table.select(*INGEST_COLUMNS)


def stream_zone_hourly_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running hourly pickup counts per zone from the trip stream."""
    return update_zone_hours(spark, base_dir, run_folder(spark, "stream_zone_hourly_demand"))


def update_zone_hours(spark: SparkSession, landing: str, folder: str) -> DataFrame:
    """Add newly landed trips to ``folder``/counts, which is partitioned by date; resumable."""
    counts = J.hourly_zone_counts(trip_stream(spark, landing))
    by_date = calendar_date("window_start")
    J.run_to_end(J.update_counts(counts, by_date, folder + "/counts", folder + "/checkpoint"))
    return read_table(spark, folder + "/counts", counts)


def stream_borough_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running trip totals per pickup borough from the trip stream."""
    return update_borough_totals(spark, base_dir, load_zones(spark, base_dir), run_folder(spark, "stream_borough_totals"))


def update_borough_totals(spark: SparkSession, landing: str, zones: DataFrame, folder: str) -> DataFrame:
    """Add newly landed trips to ``folder``/totals; resumable."""
    totals = J.borough_totals(trip_stream(spark, landing), zones)
    part = F.pmod(F.hash("Borough"), F.lit(8))  # so that a change rewrites some boroughs only
    J.run_to_end(J.update_counts(totals, part, folder + "/totals", folder + "/checkpoint"))
    return read_table(spark, folder + "/totals", totals)


def stream_trip_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trip stream with repeated deliveries dropped before they reach the table."""
    folder = run_folder(spark, "stream_trip_dedup")
    unique = J.drop_repeated_records(trip_stream(spark, base_dir, source_column=None))
    J.run_to_end(J.append_to_table(unique, folder + "/trips", folder + "/checkpoint"))
    return spark.read.parquet(folder + "/trips").select(*DEDUP_COLUMNS)


def update_weather_from_stream(spark: SparkSession, landing: str, folder: str) -> DataFrame:
    """Merge newly landed fetches into ``folder``/weather; resumable via ``folder``/checkpoint."""
    fetches = weather_stream(spark, landing)
    J.run_to_end(J.merge_weather_batches(fetches, folder + "/weather", folder + "/checkpoint"))
    return read_table(spark, folder + "/weather", fetches)


def stream_weather_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """A current weather table kept from the stream of fetches, newest fetch winning."""
    folder = run_folder(spark, "stream_weather_upsert")
    return update_weather_from_stream(spark, base_dir, folder).select(*WEATHER_COLUMNS)
