"""Cars on the road: trips under way at once, and arrivals against departures per zone.

Both are running totals over moments at which something changes.  Changes are summed per
moment first, and totals are carried from hour to hour in a table as short as the calendar,
so no licensee's or zone's trips meet in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.functions import hour_start, ntz
from ridepulse.operators.demand import hours_of, in_period
from ridepulse.operators.writes import write_and_read

HOUR = _dt.timedelta(hours=1)


def changes_under_way(trips: DataFrame, start: _dt.datetime, end: _dt.datetime, by: str) -> DataFrame:
    """How many more trips are under way from each ``moment`` on, per value of ``by``.

    A trip counts from its pickup up to, but not at, its drop-off.  What happened before the
    period counts as its first moment.  Every hour start of the period has a row.
    """
    def event(moment: Column, change: int) -> Column:
        return F.struct(F.greatest(moment, ntz(start)).alias("moment"), F.lit(change).alias("change"))

    rides = F.coalesce(F.col("dropoff_datetime") > F.col("pickup_datetime"), F.lit(False))
    events = F.when(rides, F.array(event(F.col("pickup_datetime"), 1), event(F.col("dropoff_datetime"), -1)))
    # a trip that never was under way still names its licensee
    events = F.coalesce(events, F.array(event(ntz(start), 0)))
    changes = trips.select(by, F.explode(events).alias("e")).groupBy(by, "e.moment").agg(F.sum("e.change").alias("change"))
    hours = changes.select(by).distinct().select(by, F.explode(hours_of(start, end)).alias("moment"), F.lit(0).cast("long").alias("change"))
    return changes.where(F.col("moment") < ntz(end)).union(hours).groupBy(by, "moment").agg(F.sum("change").alias("change"))


def trips_under_way(
    trips: DataFrame, start: _dt.datetime, end: _dt.datetime, folder: str, by: str = "hvfhs_license_num"
) -> DataFrame:
    """Greatest and mean number of trips under way at once, per value of ``by`` and hour.

    Every value gets all hours in [start, end), which begin and end on the hour.  The changes
    are kept in ``folder``, since both the carried totals and the hours read them.
    """
    changes = write_and_read(changes_under_way(trips, start, end, by), folder).withColumn("hour_start", hour_start("moment"))
    before = Window.partitionBy(by).orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    carried = changes.groupBy(by, "hour_start").agg(F.sum("change").alias("change"))
    carried = carried.select(by, "hour_start", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    hour = Window.partitionBy(by, "hour_start").orderBy("moment")
    until = F.coalesce(F.lead("moment").over(hour), F.col("hour_start") + F.expr("INTERVAL 1 HOUR"))
    running = changes.select(
        by, "hour_start",
        F.sum("change").over(hour).alias("since"),
        (_micros(until) - _micros(F.col("moment"))).alias("lasts"),
    )
    under_way = F.col("carried") + F.col("since")
    return (
        running.join(carried, [by, "hour_start"])
        .groupBy(by, "hour_start")
        .agg(F.max(under_way).alias("peak_trips"), (F.sum(under_way * F.col("lasts")) / (HOUR.total_seconds() * 1e6)).alias("mean_trips"))
    )


def _micros(moment: Column) -> Column:
    """Wall-clock time as a number; differences are free of the session's time zone."""
    return F.timestamp_diff("MICROSECOND", ntz("1970-01-01"), moment)


def zone_vehicle_balance(trips: DataFrame, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """Trips that leave from and arrive at each zone per hour, and the day's balance so far.

    A trip leaves in the hour of its pickup and arrives in the hour of its drop-off; a side
    with a missing zone or outside [start, end) is left out.  Hours without either have no row.
    """
    sides = F.explode(
        F.array(
            F.struct(F.col("PULocationID").alias("zone"), F.col("pickup_datetime").alias("moment"), F.lit(1).alias("out")),
            F.struct(F.col("DOLocationID").alias("zone"), F.col("dropoff_datetime").alias("moment"), F.lit(0).alias("out")),
        )
    )
    moves = trips.select(sides.alias("s")).select("s.*").where(in_period(F.col("moment"), start, end) & F.col("zone").isNotNull())
    counts = moves.groupBy(F.col("zone").alias("LocationID"), hour_start("moment").alias("hour_start")).agg(
        F.sum("out").alias("departures"), F.sum(1 - F.col("out")).alias("arrivals")
    )
    net = (F.col("arrivals") - F.col("departures")).alias("net")
    so_far = Window.partitionBy("LocationID", F.col("hour_start").cast("date")).orderBy("hour_start")
    counts = counts.select("LocationID", "hour_start", "departures", "arrivals", net)
    return counts.withColumn("day_balance", F.sum("net").over(so_far))
