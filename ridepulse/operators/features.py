"""The table that demand models train on: what was known about each zone at each hour."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.functions import day_index, hour_of_day, hour_start, is_weekend, ntz
from ridepulse.operators.demand import hours_of, zone_hourly_series
from ridepulse.operators.joins import small_side
from ridepulse.operators.weather import normalized_area

LAGS = (1, 24, 168)
WEATHER_COLUMNS = ("observed_at", "temperature_c", "precipitation_mm", "snowfall_cm", "wind_speed_kmh")


def with_past_demand(series: DataFrame, lags: tuple[int, ...] = LAGS, mean_over: int = 168) -> DataFrame:
    """Add the trips some hours earlier and their mean over the hours before.

    ``series`` has every hour of every zone.  Values that reach back before the first hour
    are null.
    """
    by_hour = Window.partitionBy("PULocationID").orderBy("hour_start")
    before = by_hour.rowsBetween(-mean_over, -1)
    past = {f"lag_{n}h": F.lag("trips", n).over(by_hour) for n in lags}
    past[f"mean_{mean_over}h"] = F.when(F.count("trips").over(before) == mean_over, F.avg("trips").over(before))
    return series.withColumns(past)


def weather_known_at(fetches: DataFrame, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """For each area and hour in [start, end), the newest weather that had been fetched by then.

    Newest means observed last, then fetched last, then from the station with the lowest id.
    A fetch is known from the first full hour at which it was both observed and retrieved, so
    a running maximum over the hours replaces a search through all earlier fetches.  Areas are
    compared without case and surrounding spaces.  Hours before an area's first fetch have nulls.
    """
    seen = F.greatest("observed_at", "retrieved_at")
    full = F.when(hour_start(seen) == seen, seen).otherwise(hour_start(seen) + F.expr("INTERVAL 1 HOUR"))
    others = [c for c in fetches.columns if c not in ("observed_at", "retrieved_at", "station_id")]
    fetch = F.struct("observed_at", "retrieved_at", (-F.col("station_id")).alias("minus_station"), *others)
    complete = F.col("observed_at").isNotNull() & F.col("retrieved_at").isNotNull() & F.col("area").isNotNull()
    known = fetches.where(complete).select(
        normalized_area(F.col("area")).alias("area_key"), F.greatest(full, ntz(start)).alias("hour_start"), fetch.alias("fetch")
    )
    newest = known.where(F.col("hour_start") < ntz(end)).groupBy("area_key", "hour_start").agg(F.max("fetch").alias("fetch"))
    hours = newest.select("area_key").distinct().select("area_key", F.explode(hours_of(start, end)).alias("hour_start"))
    so_far = Window.partitionBy("area_key").orderBy("hour_start")
    return hours.join(newest, ["area_key", "hour_start"], "left").select(
        "area_key", "hour_start", F.max("fetch").over(so_far).alias("fetch")
    )


def demand_features(
    trips: DataFrame, zones: DataFrame, fetches: DataFrame, start: _dt.datetime, end: _dt.datetime
) -> DataFrame:
    """Trips of every zone and hour in [start, end) beside past demand, calendar and known weather.

    Trips requested and weather fetched later never change a row's features.  A zone listed
    with several boroughs gets the first in binary order.
    """
    boroughs = zones.where("LocationID IS NOT NULL").groupBy(F.col("LocationID").alias("PULocationID")).agg(F.min("Borough").alias("Borough"))
    weather = weather_known_at(fetches, start, end)
    hour = F.col("hour_start")
    rows = with_past_demand(zone_hourly_series(trips, start, end)).join(small_side(boroughs), "PULocationID", "left")
    rows = rows.withColumn("area_key", normalized_area(F.col("Borough"))).join(small_side(weather), ["area_key", "hour_start"], "left")
    return rows.select(
        "PULocationID", "hour_start", "trips",
        hour_of_day(hour).alias("hour"), day_index(hour).alias("day_index"), is_weekend(hour).alias("weekend"),
        *[f"lag_{n}h" for n in LAGS], "mean_168h", "Borough",
        *[F.col(f"fetch.{c}").alias(c) for c in WEATHER_COLUMNS],
    )
