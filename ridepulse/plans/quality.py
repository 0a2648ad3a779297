"""Data-quality jobs over the trip files, the zone lookup and the weather feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridepulse.operators import quality as Q
from ridepulse.operators.writes import read_table
from ridepulse.operators.weather import update_weather_table
from ridepulse.plans.common import load_trips, load_weather, load_zones
from ridepulse.sources import TRIP_FILES, run_folder, table_path


def _files(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(table_path(base_dir, name)) for name in TRIP_FILES}


def trip_schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column layouts of the two monthly files compared."""
    jan, feb = (_files(spark, base_dir)[n].schema for n in TRIP_FILES)
    return Q.schema_drift(spark, jan, feb)


def repeated_trip_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip records delivered more than once, per monthly file."""
    return Q.repeated_rows(_files(spark, base_dir))


def trip_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The combined trip files with repeated deliveries dropped."""
    return Q.drop_repeats(load_trips(spark, base_dir))


def unmatched_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pickup ids that find no lookup row, with trip counts and shares."""
    return Q.unmatched_keys(load_trips(spark, base_dir), load_zones(spark, base_dir))


def zone_lookup_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookup ids listed more than once, with their zone names as delivered."""
    return Q.key_conflicts(spark.read.parquet(table_path(base_dir, "zone_lookup")))


def zone_lookup_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The zone lookup with exact missing-value tokens turned into nulls."""
    return load_zones(spark, base_dir)


def weather_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weather feed merged into a table of the newest fetch of each station-hour."""
    fetches = load_weather(spark, base_dir)
    table = run_folder(spark, "weather_latest") + "/weather"
    update_weather_table(fetches, table)
    return read_table(spark, table, fetches)
