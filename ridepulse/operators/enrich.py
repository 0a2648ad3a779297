"""The working trip table: calendar features, whole-minute duration and zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions import (
    calendar_date,
    day_index,
    day_name,
    duration_minutes,
    hour_of_day,
    is_weekend,
    month_number,
)
from ridepulse.operators.joins import BROADCAST_ROW_LIMIT, small_side

# Columns of the enriched table, in order.
ENRICHED_COLUMNS = (
    "request_datetime", "PULocationID", "trip_miles", "trip_time", "base_passenger_fare",
    "hour", "day_index", "day_of_week", "weekend", "date", "month", "trip_duration",
    "LocationID", "Borough", "Zone", "service_zone",
)


def with_calendar(df: DataFrame, ts: str = "request_datetime") -> DataFrame:
    """Add hour, day_index, day_of_week, weekend, date and month of ``ts``.

    All are null for a null time except ``weekend``, which is then false.
    """
    t = F.col(ts)
    return df.withColumns(
        {
            "hour": hour_of_day(t),
            "day_index": day_index(t),
            "day_of_week": day_name(t),
            "weekend": is_weekend(t),
            "date": calendar_date(t),
            "month": month_number(t),
        }
    )


def with_duration(df: DataFrame, seconds: str = "trip_time", name: str = "trip_duration") -> DataFrame:
    """Add the duration in whole minutes, rounded toward minus infinity."""
    return df.withColumn(name, duration_minutes(F.col(seconds)))


def join_zones(
    trips: DataFrame,
    zones: DataFrame,
    key: str = "PULocationID",
    zone_key: str = "LocationID",
    max_lookup_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Left join of trips to the zone lookup on ``key`` = ``zone_key``.

    Null matches null, and a lookup id listed k times gives k rows, as a
    plain left merge does.  Unmatched trips get null lookup columns.  The
    lookup is broadcast when its checked size allows, so the hot pickup zone
    never lands in one shuffle partition.
    """
    lookup = small_side(zones, max_lookup_rows).alias("z")
    joined = trips.alias("t").join(lookup, F.col(f"t.{key}").eqNullSafe(F.col(f"z.{zone_key}")), "left")
    return joined.select("t.*", *[F.col(f"z.{c}") for c in zones.columns])


def enrich_trips(trips: DataFrame, zones: DataFrame | None = None) -> DataFrame:
    """Calendar features, duration and (when given) zone columns on every trip."""
    out = with_duration(with_calendar(trips))
    if zones is not None:
        out = join_zones(out, zones)
    return out
