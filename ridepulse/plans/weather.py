"""Jobs joining demand with the weather feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridepulse.operators.features import demand_features
from ridepulse.operators.weather import borough_hourly_weather_demand as _bhwd
from ridepulse.operators.weather import latest_weather, wet_hour_change
from ridepulse.operators.writes import write_and_read
from ridepulse.plans.common import PERIOD_END, PERIOD_START, load_enriched, load_trips, load_weather, load_zones
from ridepulse.sources import run_folder


def borough_hourly_weather_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly pickups per station's borough beside the latest weather of that hour."""
    return _bhwd(load_enriched(spark, base_dir), latest_weather(load_weather(spark, base_dir)), PERIOD_START, PERIOD_END)


def borough_weather_elasticity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much demand in each borough changes in wet hours, for every hour of the week."""
    return wet_hour_change(borough_hourly_weather_demand(spark, base_dir))


def demand_feature_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training table of hourly demand models, written and read back."""
    features = demand_features(
        load_trips(spark, base_dir), load_zones(spark, base_dir), load_weather(spark, base_dir), PERIOD_START, PERIOD_END
    )
    return write_and_read(features, run_folder(spark, "demand_feature_build") + "/features")
