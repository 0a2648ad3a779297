"""Fleet jobs: how many cars demand needs, and where they pile up or run short."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridepulse.operators import fleet
from ridepulse.operators.quality import drop_repeats
from ridepulse.plans.common import PERIOD_END, PERIOD_START, load_trips
from ridepulse.sources import run_folder


def trips_under_way(spark: SparkSession, base_dir: str) -> DataFrame:
    """Greatest and mean number of trips under way at once, per licensee and hour of the period.

    A record delivered twice is one trip.
    """
    trips = drop_repeats(load_trips(spark, base_dir))
    return fleet.trips_under_way(trips, PERIOD_START, PERIOD_END, run_folder(spark, "trips_under_way") + "/changes")


def zone_vehicle_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departures, arrivals and the day's running balance per zone and hour."""
    return fleet.zone_vehicle_balance(load_trips(spark, base_dir), PERIOD_START, PERIOD_END)
