"""Loading the study tables and the study period shared by the jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from ridepulse.operators.enrich import enrich_trips
from ridepulse.sources import read_trips, read_weather, read_zone_lookup, table_path

# The study period: January and February 2024, wall clock.
PERIOD_START = _dt.datetime(2024, 1, 1)
PERIOD_END = _dt.datetime(2024, 3, 1)
FORECAST_START = _dt.datetime(2024, 2, 1)


def load_trips(spark: SparkSession, base_dir: str, source_column: str | None = None) -> DataFrame:
    """Both monthly trip files, combined by column name, repeats kept."""
    return read_trips(spark, base_dir, source_column=source_column)


def load_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """The zone lookup with missing-value tokens as nulls."""
    return read_zone_lookup(spark, table_path(base_dir, "zone_lookup"))


def load_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weather fetches as delivered."""
    return read_weather(spark, table_path(base_dir, "weather_hourly"))


def load_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips with calendar features, duration and pickup zone columns."""
    return enrich_trips(load_trips(spark, base_dir), load_zones(spark, base_dir))
