"""Demand jobs: counts by time, zone and borough over both trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import datetime as dt

from ridepulse.operators import demand as D
from ridepulse.operators import flows
from ridepulse.plans.common import PERIOD_END, PERIOD_START, load_trips, load_zones


def daily_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per calendar date of request."""
    return D.daily_demand(load_trips(spark, base_dir))


def hourly_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per hour of day, pooled over all dates."""
    return D.hourly_demand(load_trips(spark, base_dir))


def day_of_week_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per weekday, Monday to Sunday, always seven rows."""
    return D.day_of_week_demand(load_trips(spark, base_dir))


def monthly_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per calendar year-month."""
    return D.monthly_demand(load_trips(spark, base_dir))


def weekend_hourly_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekend trips per hour of day."""
    return D.weekend_hourly_demand(load_trips(spark, base_dir))


def weekday_hourly_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekday trips per hour of day."""
    return D.weekday_hourly_demand(load_trips(spark, base_dir))


def borough_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per pickup borough, ranked from busiest."""
    counts = D.zone_attribute_counts(load_trips(spark, base_dir), load_zones(spark, base_dir), "Borough")
    return D.ranked_counts(counts, "Borough").select("Borough", "trips", "rank")


def month_number_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per month number, merging years."""
    return D.month_number_demand(load_trips(spark, base_dir))


def daily_demand_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per month number and date."""
    return D.daily_demand_by_month(load_trips(spark, base_dir))


def duration_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per whole minute of duration, uncleaned."""
    return D.duration_frequency(load_trips(spark, base_dir))


def distance_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per exact mileage value, uncleaned."""
    return D.distance_frequency(load_trips(spark, base_dir))


def hour_of_week_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips in each of the 168 weekday-hour cells."""
    return D.hour_of_week_demand(load_trips(spark, base_dir))


def day_type_hourly_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average trips per day at each hour for weekdays and weekends of the study period."""
    return D.day_type_hourly_mean(load_trips(spark, base_dir), PERIOD_START.date(), PERIOD_END.date())


def daily_demand_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily trips of the study period with a seven-day mean and week-on-week change."""
    return D.daily_demand_trend(load_trips(spark, base_dir), PERIOD_START.date(), PERIOD_END.date())


def zone_hourly_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per pickup zone id, date and hour."""
    return D.zone_hourly_demand(load_trips(spark, base_dir))


def zone_hourly_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-free hourly trips per zone over the study period."""
    return D.zone_hourly_series(load_trips(spark, base_dir), PERIOD_START, PERIOD_END)


def licensee_monthly_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per licensee and month with the licensee's share of the month."""
    return D.licensee_monthly_share(load_trips(spark, base_dir))


def monthly_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per month with each month's share of the total."""
    return D.monthly_share(load_trips(spark, base_dir))


def peak_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranked peak hours overall, on weekdays and on weekends."""
    return D.peak_hours(load_trips(spark, base_dir))


def short_trip_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of trips under 15 miles, under 30 minutes and both."""
    return D.short_trip_share(load_trips(spark, base_dir))


def out_of_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips requested outside the study period, per month."""
    return D.out_of_period(load_trips(spark, base_dir), PERIOD_START, PERIOD_END)


def top_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten busiest pickup zones."""
    counts = D.zone_attribute_counts(load_trips(spark, base_dir), load_zones(spark, base_dir), "Zone")
    return D.ranked_counts(counts, "Zone").where("rank <= 10").select("rank", "Zone", "trips")


def borough_hourly_day_type_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per borough, day type and hour."""
    return D.borough_hourly_day_type_counts(load_trips(spark, base_dir), load_zones(spark, base_dir)).select(
        "Borough", "day_type", "hour", "trips"
    )


def od_borough_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per pickup borough and drop-off borough."""
    return flows.borough_flows(load_trips(spark, base_dir), load_zones(spark, base_dir))


def hourly_speed_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and median speed of cleaned trips per day type and hour."""
    return flows.speed_profile(load_trips(spark, base_dir))


def driver_pay_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Driver pay as a share of base fares per licensee and month."""
    return flows.driver_pay_share(load_trips(spark, base_dir))


def zone_share_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each pickup zone's share of January and February trips and its change."""
    return flows.zone_share_shift(
        load_trips(spark, base_dir),
        (PERIOD_START, dt.datetime(2024, 2, 1)),
        (dt.datetime(2024, 2, 1), PERIOD_END),
    )


def zone_hourly_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median speed per pickup zone and hour of the week, for congestion maps."""
    return flows.zone_speeds(load_trips(spark, base_dir))


def pickup_wait_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long riders wait for their car in each zone and hour of day."""
    return flows.pickup_waits(load_trips(spark, base_dir))
