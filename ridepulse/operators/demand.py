"""Demand counts: trips per date, hour, weekday, month, zone and borough.

"Demand" is a row count.  Every count is a grouped aggregate, so Spark
counts within each input partition first and shuffles only one row per key
and partition: a pickup zone holding a large share of all trips never lands
whole in one task.  Rows whose key is null are not counted.  Where a chart
needs every category (seven weekdays, 24 hours, 168 week cells, every hour
of a period) the fixed grid is generated and the counts are joined to it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.functions import (
    DAY_NAMES,
    calendar_date,
    day_index,
    duration_minutes,
    hour_of_day,
    hour_start,
    is_weekend,
    missing_as_null,
    month_number,
    month_start,
    ntz,
)
from ridepulse.operators.joins import small_side

TS = "request_datetime"


def count_by(df: DataFrame, keys: dict[str, Column], name: str = "trips") -> DataFrame:
    """Rows per combination of the key expressions, skipping null keys."""
    keyed = df.select(*[expr.alias(k) for k, expr in keys.items()])
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    return keyed.where(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _ts(ts: str) -> Column:
    return F.col(ts)


def filter_day_type(df: DataFrame, weekend: bool, ts: str = TS) -> DataFrame:
    """Weekend rows (Saturday, Sunday) or weekday rows; a missing time counts as a weekday."""
    return df.where(is_weekend(_ts(ts)) == F.lit(weekend))


def filter_month(df: DataFrame, months: int | tuple[int, ...], ts: str = TS) -> DataFrame:
    """Rows whose request falls in the given month number(s), any year."""
    months = (months,) if isinstance(months, int) else tuple(months)
    return df.where(month_number(_ts(ts)).isin(*months))


def sorted_by_key(counts: DataFrame, *keys: str) -> DataFrame:
    """Counts in ascending key order (a range-partitioned sort, for display)."""
    return counts.orderBy(*[F.asc_nulls_last(k) for k in keys])


def daily_demand(trips: DataFrame, ts: str = TS) -> DataFrame:
    """Trips per calendar date that occurs."""
    return count_by(trips, {"date": calendar_date(_ts(ts))})


def hourly_demand(trips: DataFrame, ts: str = TS) -> DataFrame:
    """Trips per hour of day, pooled over all dates."""
    return count_by(trips, {"hour": hour_of_day(_ts(ts))})


def day_of_week_demand(trips: DataFrame, ts: str = TS) -> DataFrame:
    """Trips per weekday, Monday (0) to Sunday (6); always seven rows."""
    counts = count_by(trips, {"day_index": day_index(_ts(ts))})
    spark = trips.sparkSession
    days = spark.createDataFrame(list(enumerate(DAY_NAMES)), "day_index int, day_of_week string")
    return (
        days.join(F.broadcast(counts), "day_index", "left")
        .select("day_index", "day_of_week", F.coalesce("trips", F.lit(0).cast("bigint")).alias("trips"))
    )


def monthly_demand(trips: DataFrame, ts: str = TS) -> DataFrame:
    """Trips per year-month, keyed by the month's first day."""
    return count_by(trips, {"month_start": month_start(_ts(ts))})


def day_type_hourly_demand(trips: DataFrame, weekend: bool, ts: str = TS) -> DataFrame:
    """Trips per hour over weekend (or weekday) dates only, as totals."""
    return count_by(filter_day_type(trips, weekend, ts), {"hour": hour_of_day(_ts(ts))})


def weekend_hourly_demand(trips: DataFrame, ts: str = TS) -> DataFrame:
    """Weekend trips per hour of day."""
    return day_type_hourly_demand(trips, True, ts)


def weekday_hourly_demand(trips: DataFrame, ts: str = TS) -> DataFrame:
    """Monday-to-Friday trips per hour of day."""
    return day_type_hourly_demand(trips, False, ts)


def month_number_demand(trips: DataFrame, ts: str = TS) -> DataFrame:
    """Trips per month number 1-12, merging years."""
    return count_by(trips, {"month": month_number(_ts(ts))})


def daily_demand_by_month(trips: DataFrame, ts: str = TS) -> DataFrame:
    """Trips per month number and calendar date."""
    return count_by(trips, {"month": month_number(_ts(ts)), "date": calendar_date(_ts(ts))})


def duration_frequency(trips: DataFrame, seconds: str = "trip_time") -> DataFrame:
    """Trips per whole minute of duration."""
    return count_by(trips, {"trip_duration": duration_minutes(F.col(seconds))})


def distance_frequency(trips: DataFrame, miles: str = "trip_miles") -> DataFrame:
    """Trips per exact mileage value; NaN counts as missing, -0.0 as 0.0."""
    value = missing_as_null(F.col(miles))
    return count_by(trips, {"trip_miles": F.when(value == 0, F.lit(0.0)).otherwise(value)})


def ranked_counts(counts: DataFrame, key: str, name: str = "trips", rank: str = "rank") -> DataFrame:
    """Add the position by count descending, ties by key ascending, from 1.

    Runs on an aggregate whose size is bounded by the number of keys.
    """
    w = Window.orderBy(F.desc(name), F.asc(key))
    return counts.withColumn(rank, F.row_number().over(w))


def zone_attribute_counts(
    trips: DataFrame,
    zones: DataFrame,
    attribute: str,
    keys: dict[str, Column] | None = None,
    key: str = "PULocationID",
    zone_key: str = "LocationID",
) -> DataFrame:
    """Trips per lookup attribute (and extra keys), counted per pickup id before the join.

    Counting per pickup id first shrinks the trips to one row per id and
    key before they meet the lookup.  A lookup id listed k times still
    counts its trips k times and null ids still match a null lookup id, so
    the sums equal those of joining every trip first.  Rows with a null
    extra key or a null attribute are not counted.
    """
    keys = keys or {}
    keyed = trips.select(F.col(key).alias("_id"), *[c.alias(k) for k, c in keys.items()])
    for k in keys:
        keyed = keyed.where(F.col(k).isNotNull())
    per_id = keyed.groupBy("_id", *keys).agg(F.count(F.lit(1)).alias("_n"))
    lookup = small_side(zones.select(F.col(zone_key).alias("_lid"), attribute))
    joined = per_id.join(lookup, F.col("_id").eqNullSafe(F.col("_lid")))
    return (
        joined.where(F.col(attribute).isNotNull())
        .groupBy(attribute, *keys)
        .agg(F.sum("_n").cast("bigint").alias("trips"))
    )


def borough_demand(enriched: DataFrame) -> DataFrame:
    """Trips per pickup borough of the zone-joined trips, ranked from busiest."""
    counts = count_by(enriched, {"Borough": F.col("Borough")})
    return ranked_counts(counts, "Borough").select("Borough", "trips", "rank")


def top_zones(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup zones by name (a top-k report)."""
    counts = count_by(enriched, {"Zone": F.col("Zone")})
    return ranked_counts(counts, "Zone").where(F.col("rank") <= k).select("rank", "Zone", "trips")


def day_type(ts: Column) -> Column:
    """'weekend' on Saturday and Sunday, else 'weekday' (also for a missing time)."""
    return F.when(is_weekend(ts), F.lit("weekend")).otherwise(F.lit("weekday"))


def borough_hourly_day_type_counts(trips: DataFrame, zones: DataFrame, ts: str = TS) -> DataFrame:
    """Trips per pickup borough, day type and hour, counted per pickup id before the lookup join."""
    t = _ts(ts)
    return zone_attribute_counts(
        trips.where(t.isNotNull()), zones, "Borough", {"day_type": day_type(t), "hour": hour_of_day(t)}
    )


def borough_hourly_day_type_demand(enriched: DataFrame, ts: str = TS) -> DataFrame:
    """Trips per borough, day type (weekday or weekend) and hour."""
    day_type = F.when(is_weekend(_ts(ts)), F.lit("weekend")).otherwise(F.lit("weekday"))
    return count_by(
        enriched.where(_ts(ts).isNotNull()),
        {"Borough": F.col("Borough"), "day_type": day_type, "hour": hour_of_day(_ts(ts))},
    )


def hour_of_week_demand(trips: DataFrame, ts: str = TS) -> DataFrame:
    """Trips in each of the 168 weekday-and-hour cells, zero when empty."""
    counts = count_by(trips, {"day_index": day_index(_ts(ts)), "hour": hour_of_day(_ts(ts))})
    cells = trips.sparkSession.range(168).select(
        (F.col("id") / 24).cast("int").alias("day_index"), (F.col("id") % 24).cast("int").alias("hour")
    )
    return cells.join(F.broadcast(counts), ["day_index", "hour"], "left").select(
        "day_index", "hour", F.coalesce("trips", F.lit(0).cast("bigint")).alias("trips")
    )


def in_period(ts: Column, start: _dt.datetime, end: _dt.datetime) -> Column:
    """``start <= ts < end`` on wall-clock time; pushed down to the scan."""
    return (ts >= ntz(start)) & (ts < ntz(end))


def period_dates(spark, start: _dt.date, end: _dt.date) -> DataFrame:
    """One row per date from ``start`` up to but excluding ``end``."""
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(start), F.date_sub(F.lit(end), 1), F.expr("INTERVAL 1 DAY"))
        ).alias("date")
    )


def period_hours(spark, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """One row per hour start from ``start`` up to but excluding ``end``."""
    last = end - _dt.timedelta(hours=1)
    return spark.range(1).select(
        F.explode(F.sequence(ntz(start), ntz(last), F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )


def daily_counts_in_period(trips: DataFrame, start: _dt.date, end: _dt.date, ts: str = TS) -> DataFrame:
    """Trips per date for every date in [start, end), zero when none."""
    t = _ts(ts)
    counts = count_by(
        trips.where(in_period(t, _dt.datetime.combine(start, _dt.time()), _dt.datetime.combine(end, _dt.time()))),
        {"date": calendar_date(t)},
    )
    return period_dates(trips.sparkSession, start, end).join(F.broadcast(counts), "date", "left").select(
        "date", F.coalesce("trips", F.lit(0).cast("bigint")).alias("trips")
    )


def day_type_hourly_mean(trips: DataFrame, start: _dt.date, end: _dt.date, ts: str = TS) -> DataFrame:
    """Average trips per day at each hour, for weekdays and for weekends.

    The divisor counts the calendar dates of each type in [start, end),
    whether or not they have trips.
    """
    t = _ts(ts)
    day_type = F.when(is_weekend(t), F.lit("weekend")).otherwise(F.lit("weekday"))
    lo, hi = _dt.datetime.combine(start, _dt.time()), _dt.datetime.combine(end, _dt.time())
    counts = count_by(trips.where(in_period(t, lo, hi)), {"day_type": day_type, "hour": hour_of_day(t)})
    spark = trips.sparkSession
    days = (
        period_dates(spark, start, end)
        .select(F.when(F.weekday("date") >= 5, F.lit("weekend")).otherwise(F.lit("weekday")).alias("day_type"))
        .groupBy("day_type")
        .agg(F.count(F.lit(1)).alias("days"))
    )
    grid = days.select("day_type", "days", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return grid.join(F.broadcast(counts), ["day_type", "hour"], "left").select(
        "day_type",
        "hour",
        F.coalesce("trips", F.lit(0).cast("bigint")).alias("trips"),
        "days",
        (F.coalesce("trips", F.lit(0)) / F.col("days")).alias("mean_per_day"),
    )


def daily_demand_trend(trips: DataFrame, start: _dt.date, end: _dt.date, ts: str = TS) -> DataFrame:
    """Daily trips with a trailing seven-day mean and the change on a week before."""
    daily = daily_counts_in_period(trips, start, end, ts)
    w = Window.orderBy("date")
    n_before = F.count(F.lit(1)).over(w.rowsBetween(-6, 0))
    week_before = F.lag("trips", 7).over(w)
    return daily.select(
        "date",
        "trips",
        F.when(n_before == 7, F.avg("trips").over(w.rowsBetween(-6, 0))).alias("mean_7d"),
        week_before.alias("trips_week_before"),
    ).withColumn(
        "week_change",
        F.when(
            F.col("trips_week_before") != 0,
            (F.col("trips") - F.col("trips_week_before")) / F.col("trips_week_before"),
        ),
    )


def zone_hourly_demand(trips: DataFrame, ts: str = TS) -> DataFrame:
    """Trips per pickup zone id, date and hour: the zone demand cube."""
    t = _ts(ts)
    return count_by(
        trips, {"PULocationID": F.col("PULocationID"), "date": calendar_date(t), "hour": hour_of_day(t)}
    )


def zone_hour_counts(trips: DataFrame, start: _dt.datetime, end: _dt.datetime, ts: str = TS) -> DataFrame:
    """Trips per zone id and hour start within [start, end)."""
    t = _ts(ts)
    return count_by(
        trips.where(in_period(t, start, end)),
        {"PULocationID": F.col("PULocationID"), "hour_start": hour_start(t)},
    )


def zone_hour_grid(zones: DataFrame, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """Every (zone id, hour start) for the zones given and hours in [start, end).

    Each zone row expands to its hours in place, so the grid is produced
    without any join and stays partitioned like ``zones``.
    """
    last = end - _dt.timedelta(hours=1)
    return zones.select(
        "PULocationID",
        F.explode(F.sequence(ntz(start), ntz(last), F.expr("INTERVAL 1 HOUR"))).alias("hour_start"),
    )


def hour_maps(counts: DataFrame, key: str = "PULocationID") -> DataFrame:
    """One row per zone with a map from hour start to trips.

    A zone's map holds at most one entry per hour of the counted period,
    so its size is bounded by the calendar, not by the zone's trips.
    """
    return counts.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("hour_start", "trips"))).alias("hours"))


def hours_of(start: _dt.datetime, end: _dt.datetime) -> Column:
    """The array of hour starts in [start, end)."""
    return F.sequence(ntz(start), ntz(end - _dt.timedelta(hours=1)), F.expr("INTERVAL 1 HOUR"))


def zone_hourly_series(trips: DataFrame, start: _dt.datetime, end: _dt.datetime, ts: str = TS) -> DataFrame:
    """Gap-free hourly trips per zone over [start, end), zeros included.

    Zones are those with at least one trip in the period.  After one
    counting pass, each zone's counts become a map and its full series is
    generated from it in place: no join and no second scan of the trips.
    """
    maps = hour_maps(zone_hour_counts(trips, start, end, ts))
    return maps.select("PULocationID", "hours", F.explode(hours_of(start, end)).alias("hour_start")).select(
        "PULocationID",
        "hour_start",
        F.coalesce(F.element_at("hours", F.col("hour_start")), F.lit(0).cast("bigint")).alias("trips"),
    )


def share_of_total(counts: DataFrame, by: list[str], name: str = "trips", share: str = "share") -> DataFrame:
    """Each row's count divided by the total of its ``by`` group (all rows when empty)."""
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return counts.withColumn(share, F.col(name) / F.sum(name).over(w))


def monthly_share(trips: DataFrame, ts: str = TS) -> DataFrame:
    """Trips per year-month with the overall total and each month's share."""
    counts = monthly_demand(trips, ts)
    w = Window.partitionBy()
    return counts.select(
        "month_start", "trips", F.sum("trips").over(w).alias("total"), (F.col("trips") / F.sum("trips").over(w)).alias("share")
    )


def licensee_monthly_share(trips: DataFrame, ts: str = TS) -> DataFrame:
    """Trips per year-month and licensee with the licensee's share of the month."""
    t = _ts(ts)
    counts = count_by(
        trips.where(t.isNotNull()),
        {"month_start": month_start(t), "hvfhs_license_num": F.col("hvfhs_license_num")},
    )
    return share_of_total(counts, ["month_start"])


def out_of_period(trips: DataFrame, start: _dt.datetime, end: _dt.datetime, ts: str = TS) -> DataFrame:
    """Trips requested before ``start`` or from ``end`` on, per year-month."""
    t = _ts(ts)
    return count_by(trips.where((t < ntz(start)) | (t >= ntz(end))), {"month_start": month_start(t)})


def peak_hours(trips: DataFrame, ts: str = TS) -> DataFrame:
    """Local peaks of the 24-hour profile overall, on weekdays and on weekends.

    An hour is a peak when its count exceeds the previous hour's and is at
    least the next hour's, wrapping at midnight.  Peaks are ranked by count
    descending, ties by hour.
    """
    t = _ts(ts)
    base = trips.where(t.isNotNull()).select(
        hour_of_day(t).alias("hour"),
        F.when(is_weekend(t), F.lit("weekend")).otherwise(F.lit("weekday")).alias("day_type"),
    )
    by_type = base.groupBy("day_type", "hour").agg(F.count(F.lit(1)).alias("trips"))
    overall = by_type.groupBy("hour").agg(F.sum("trips").alias("trips")).select(
        F.lit("all").alias("day_type"), "hour", "trips"
    )
    counts = by_type.unionByName(overall)
    spark = trips.sparkSession
    grid = spark.createDataFrame([(d, h) for d in ("all", "weekday", "weekend") for h in range(24)], "day_type string, hour int")
    full = grid.join(F.broadcast(counts), ["day_type", "hour"], "left").select(
        "day_type", "hour", F.coalesce("trips", F.lit(0).cast("bigint")).alias("trips")
    )
    w = Window.partitionBy("day_type").orderBy("hour")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prev = F.coalesce(F.lag("trips").over(w), F.last("trips").over(whole))
    nxt = F.coalesce(F.lead("trips").over(w), F.first("trips").over(whole))
    peaks = full.select("day_type", "hour", "trips", prev.alias("prev"), nxt.alias("next")).where(
        (F.col("trips") > F.col("prev")) & (F.col("trips") >= F.col("next"))
    )
    rank_w = Window.partitionBy("day_type").orderBy(F.desc("trips"), F.asc("hour"))
    return peaks.select("day_type", "hour", "trips", F.row_number().over(rank_w).alias("rank"))


def short_trip_share(trips: DataFrame, miles: float = 15.0, minutes: int = 30) -> DataFrame:
    """Share of all trips under ``miles``, under ``minutes`` and under both.

    Missing values never meet a condition but stay in the total.
    """
    m = missing_as_null(F.col("trip_miles"))
    short_d = F.coalesce(m < F.lit(miles), F.lit(False))
    short_t = F.coalesce(F.col("trip_time") < F.lit(minutes * 60), F.lit(False))
    agg = trips.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(short_d).alias("d"),
        F.count_if(short_t).alias("t"),
        F.count_if(short_d & short_t).alias("b"),
    )
    return agg.select(
        "total",
        *[F.try_divide(F.col(c).cast("double"), F.col("total")).alias(n) for c, n in
          (("d", "share_short_distance"), ("t", "share_short_time"), ("b", "share_both"))],
    )
