"""The weather feed: newest fetch per station and hour, and demand beside weather."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions import day_index, hour_of_day, hour_start, missing_as_null, month_start, ntz
from ridepulse.operators.writes import merge_partitions
from ridepulse.sources.weather import WEATHER_KEY, WEATHER_MEASURES


def latest_weather(fetches: DataFrame, key: tuple[str, ...] = WEATHER_KEY, version: str = "retrieved_at") -> DataFrame:
    """One row per station and hour: the fetch with the greatest ``version``.

    A grouped ``max_by`` keeps whole rows, so an earlier fetch never fills a
    null of a later one.  Fetches equal in key and version are identical, so
    ties are harmless.  The operation is a merge: applying it to the result
    plus a newer batch equals applying it to all fetches at once.
    """
    others = [c for c in fetches.columns if c not in key]
    latest = fetches.groupBy(*key).agg(F.max_by(F.struct(*others), F.col(version)).alias("_row"))
    return latest.select(*key, "_row.*").select(*fetches.columns)


def merge_weather(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge a batch of fetches into the current weather table by station and hour."""
    return latest_weather(current.unionByName(updates))


def update_weather_table(fetches: DataFrame, table: str) -> None:
    """Merge a batch of fetches into the current weather table stored at ``table``.

    Only the months that the batch speaks of are read and written again.  An
    older fetch that comes late changes nothing, nor does a batch merged twice.
    """
    merge_partitions(fetches.withColumn("month", month_start("observed_at")), table, "month", latest_weather)


def normalized_area(c) -> F.Column:
    """Borough or area text trimmed and case-folded, for matching stations to trips."""
    return F.lower(F.trim(c))


def borough_hourly_weather_demand(
    enriched: DataFrame, weather_latest: DataFrame, start: _dt.datetime, end: _dt.datetime
) -> DataFrame:
    """Hourly pickups per weather station's borough, next to that hour's weather.

    Trips are counted per (normalized borough, hour) first, so the join to
    stations and weather runs on a table bounded by boroughs x hours.
    """
    t = F.col("request_datetime")
    counts = (
        enriched.where((t >= ntz(start)) & (t < ntz(end)) & F.col("Borough").isNotNull())
        .groupBy(normalized_area(F.col("Borough")).alias("_area"), hour_start(t).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    stations = weather_latest.groupBy("station_id").agg(F.min("area").alias("area"))
    last = end - _dt.timedelta(hours=1)
    grid = stations.select(
        "station_id", "area",
        normalized_area(F.col("area")).alias("_area"),
        F.explode(F.sequence(ntz(start), ntz(last), F.expr("INTERVAL 1 HOUR"))).alias("hour_start"),
    )
    weather = weather_latest.select(
        "station_id", F.col("observed_at").alias("hour_start"), *WEATHER_MEASURES
    )
    return (
        grid.join(counts, ["_area", "hour_start"], "left")
        .join(weather, ["station_id", "hour_start"], "left")
        .select(
            "station_id", "area", "hour_start",
            F.coalesce("trips", F.lit(0).cast("bigint")).alias("trips"),
            *WEATHER_MEASURES,
        )
    )


def wet_hour_change(hourly: DataFrame) -> DataFrame:
    """Mean trips in wet and dry hours per station, weekday and hour, and the relative change.

    ``hourly`` comes from :func:`borough_hourly_weather_demand`.  Hours with an unknown
    amount of rain count on neither side; every weekday and hour keeps its row.
    """
    rain, trips = missing_as_null("precipitation_mm"), F.col("trips")
    means = hourly.groupBy(
        "station_id", "area", day_index("hour_start").cast("int").alias("day_index"), hour_of_day("hour_start").cast("int").alias("hour")
    ).agg(
        F.count(F.when(rain > 0, 1)).alias("wet_hours"),
        F.count(F.when(rain <= 0, 1)).alias("dry_hours"),
        F.avg(F.when(rain > 0, trips)).alias("wet_mean"),
        F.avg(F.when(rain <= 0, trips)).alias("dry_mean"),
    )
    dry = F.col("dry_mean")
    return means.withColumn("change", F.when(dry != 0, (F.col("wet_mean") - dry) / dry))
