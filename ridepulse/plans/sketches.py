"""Approximate jobs: tail quantiles, active zones, busiest zones, zone fare quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.functions import calendar_date, duration_minutes
from ridepulse.operators import sketches as K
from ridepulse.operators import stats as S
from ridepulse.operators.cleaning import DEFAULT_RULES, CleaningRules, clean
from ridepulse.plans.common import load_trips


def approx_tail_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate p95, p99 and p99.9 of raw distance and duration."""
    trips = load_trips(spark, base_dir)
    return S.approx_quantiles(
        trips,
        {("trip_miles",): F.col("trip_miles"), ("trip_duration",): duration_minutes(F.col("trip_time"))},
        ["measure"],
        accuracy=10_000,
    )


def approx_daily_active_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact trips and an estimate of distinct pickup zones per date."""
    trips = load_trips(spark, base_dir)
    return K.approx_distinct_by(
        trips, {"date": calendar_date(F.col("request_datetime"))}, F.col("PULocationID"),
        rsd=0.01, estimate_name="zones_estimate",
    )


def approx_busiest_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pickup zones holding at least one percent of trips."""
    return K.frequent_keys(load_trips(spark, base_dir), "PULocationID", 0.01)


def approx_zone_fare_quantiles(spark: SparkSession, base_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Approximate median and p90 fare of cleaned trips per pickup zone."""
    cleaned = clean(load_trips(spark, base_dir), rules).where(F.col("PULocationID").isNotNull())
    return K.approx_group_quantiles(
        cleaned, "PULocationID", F.col("base_passenger_fare"), (0.5, 0.9), ("fare_p50", "fare_p90"), accuracy=1000
    )
