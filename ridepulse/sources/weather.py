"""The hourly weather feed: one row per fetch of one station-hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WEATHER_KEY = ("station_id", "observed_at")
WEATHER_MEASURES = ("temperature_c", "precipitation_mm", "snowfall_cm", "wind_speed_kmh")


def read_weather(spark: SparkSession, path: str) -> DataFrame:
    """Read the weather fetches as delivered (revisions and repeats included)."""
    return spark.read.parquet(path)
