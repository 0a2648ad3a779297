"""Movement and money profiles of trips: borough-to-borough flows, speeds,
driver pay and zone share shifts between periods."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.functions import day_index, hour_of_day, is_weekend, missing_as_null, month_start
from ridepulse.operators.cleaning import DEFAULT_RULES, CleaningRules
from ridepulse.operators.demand import in_period
from ridepulse.operators.joins import small_side
from ridepulse.operators.stats import group_quantiles


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per pickup borough and drop-off borough.

    Both location ids are joined to the (broadcast) lookup with null
    matching null and repeated ids multiplying rows; trips with either
    borough unknown are not counted.
    """
    lookup = small_side(zones.select("LocationID", "Borough"))
    pu = lookup.select(F.col("LocationID").alias("_pu"), F.col("Borough").alias("pickup_borough"))
    do = lookup.select(F.col("LocationID").alias("_do"), F.col("Borough").alias("dropoff_borough"))
    joined = (
        trips.select("PULocationID", "DOLocationID")
        .join(pu, F.col("PULocationID").eqNullSafe(F.col("_pu")))
        .join(do, F.col("DOLocationID").eqNullSafe(F.col("_do")))
    )
    return (
        joined.where(F.col("pickup_borough").isNotNull() & F.col("dropoff_borough").isNotNull())
        .groupBy("pickup_borough", "dropoff_borough")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def speed_profile(trips: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Speed in miles per hour of cleaned trips with a positive duration, per day type and hour.

    Returns trips, mean speed and the median speed from a bounded-memory
    sketch (rank error at most 1/10,000 of the group's trips): speeds are
    ratios with as many distinct values as trips, so an exact median would
    gather a whole group's speeds in one task.
    """
    t = F.col("request_datetime")
    kept = trips.where(rules.all_ok() & (F.col("trip_time") > 0) & t.isNotNull())
    speed = missing_as_null(F.col("trip_miles")) / (F.col("trip_time") / F.lit(3600.0))
    return (
        kept.select(
            F.when(is_weekend(t), F.lit("weekend")).otherwise(F.lit("weekday")).alias("day_type"),
            hour_of_day(t).alias("hour"),
            speed.alias("speed_mph"),
        )
        .groupBy("day_type", "hour")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("speed_mph").alias("mean_mph"),
            F.percentile_approx("speed_mph", 0.5, 10_000).alias("median_mph"),
        )
    )


def driver_pay_share(trips: DataFrame) -> DataFrame:
    """Per licensee and month: trips, fares, driver pay and pay as a share of fares.

    Rows with a missing request time or a missing (null or NaN) fare or pay
    are left out of the sums; the share is null when fares sum to zero.
    """
    t = F.col("request_datetime")
    fare = missing_as_null(F.col("base_passenger_fare"))
    pay = missing_as_null(F.col("driver_pay"))
    kept = trips.where(t.isNotNull() & fare.isNotNull() & pay.isNotNull())
    agg = kept.groupBy(month_start(t).alias("month_start"), F.col("hvfhs_license_num")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(fare).alias("fare_total"),
        F.sum(pay).alias("driver_pay_total"),
    )
    return agg.withColumn("pay_share", F.try_divide(F.col("driver_pay_total"), F.col("fare_total")))


def zone_share_shift(trips: DataFrame, first: tuple[_dt.datetime, _dt.datetime],
                     second: tuple[_dt.datetime, _dt.datetime]) -> DataFrame:
    """Each pickup zone's share of trips in two periods and the change between them.

    One scan counts both periods per zone; shares divide by each period's
    total over zones with a known id.
    """
    t = F.col("request_datetime")
    in_a, in_b = in_period(t, *first), in_period(t, *second)
    counts = (
        trips.where(F.col("PULocationID").isNotNull() & (in_a | in_b))
        .groupBy("PULocationID")
        .agg(F.count_if(in_a).alias("first_trips"), F.count_if(in_b).alias("second_trips"))
    )
    whole = Window.partitionBy()
    return counts.select(
        "PULocationID",
        F.col("first_trips").cast("bigint").alias("first_trips"),
        F.col("second_trips").cast("bigint").alias("second_trips"),
        F.try_divide(F.col("first_trips"), F.sum("first_trips").over(whole)).alias("first_share"),
        F.try_divide(F.col("second_trips"), F.sum("second_trips").over(whole)).alias("second_share"),
    ).withColumn("share_change", F.col("second_share") - F.col("first_share"))


def zone_speeds(trips: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Exact median speed of cleaned trips per pickup zone, weekday and hour.

    A trip of zero miles has speed 0 and counts; one without duration doesn't.
    """
    t = F.col("request_datetime")
    kept = trips.where(rules.all_ok() & (F.col("trip_time") > 0) & t.isNotNull() & F.col("PULocationID").isNotNull())
    speeds = kept.select(
        "PULocationID",
        day_index(t).cast("int").alias("day_index"),
        hour_of_day(t).cast("int").alias("hour"),
        (F.col("trip_miles") * 3600 / F.col("trip_time")).alias("speed_mph"),
    )
    return group_quantiles(speeds, ["PULocationID", "day_index", "hour"], "speed_mph", {"median_mph": 0.5}, "trips")


def pickup_waits(trips: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of the minutes from request to pickup, per zone and hour.

    Pickups before their request are clock faults and left out.
    """
    waited = trips.where("PULocationID IS NOT NULL AND pickup_datetime >= request_datetime").withColumn(
        "_wait", F.col("pickup_datetime") - F.col("request_datetime")
    )
    seconds = F.expr(
        "extract(DAY FROM _wait) * 86400 + extract(HOUR FROM _wait) * 3600"
        " + extract(MINUTE FROM _wait) * 60 + extract(SECOND FROM _wait)"
    )
    waits = waited.select(
        "PULocationID", hour_of_day("request_datetime").cast("int").alias("hour"), (seconds.cast("double") / 60).alias("wait")
    )
    return group_quantiles(waits, ["PULocationID", "hour"], "wait", {"wait_p50": 0.5, "wait_p90": 0.9}, "trips")
