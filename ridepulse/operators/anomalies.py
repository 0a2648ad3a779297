"""Days on which a zone's demand was unusual for that weekday."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.functions import calendar_date
from ridepulse.operators.demand import count_by, in_period

# makes the median deviation of a normal distribution equal to its standard deviation
NORMAL_SPREAD = 1.4826


def median_of(values: Column) -> Column:
    """The median of an array of numbers; the mean of the middle two if their number is even."""
    ordered, n = F.array_sort(values), F.size(values)
    low, high = F.floor((n + 1) / 2).cast("int"), F.floor(n / 2).cast("int") + 1
    return F.when(n > 0, (F.get(ordered, low - 1) + F.get(ordered, high - 1)) / 2)


def zone_demand_anomalies(trips: DataFrame, start: _dt.date, end: _dt.date, threshold: float = 4.0) -> DataFrame:
    """Each zone's trips on every date in [start, end) against its other dates of the same weekday.

    ``expected`` is the median of those and ``score`` the distance from it, in robust standard
    deviations but at least the spread of random arrivals.  The judged day is left out of
    both, so a single odd day can't hide itself.  Zones without trips in the period have no
    rows; dates of a weekday that occurs once have nothing to compare with and null scores.
    """
    t = F.col("request_datetime")
    first, last = (_dt.datetime.combine(d, _dt.time()) for d in (start, end))
    counts = count_by(trips.where(in_period(t, first, last)), {"PULocationID": F.col("PULocationID"), "date": calendar_date(t)})
    # a zone's dates are few, whatever its trips, so they fit in one row
    zones = counts.groupBy("PULocationID").agg(F.map_from_entries(F.collect_list(F.struct("date", "trips"))).alias("found"))
    dates = F.sequence(F.lit(start), F.date_sub(F.lit(end), 1))
    days = F.transform(dates, lambda d: F.struct(d.alias("date"), F.coalesce(F.element_at("found", d), F.lit(0).cast("long")).alias("trips")))
    zones = zones.select("PULocationID", days.alias("days"))
    days = zones.select("PULocationID", "days", F.explode("days").alias("day")).select("PULocationID", "day.*", "days")
    same_weekday = F.filter("days", lambda d: (d.date != F.col("date")) & (F.weekday(d.date) == F.weekday("date")))
    days = days.select("PULocationID", "date", "trips", F.transform(same_weekday, lambda d: d.trips.cast("double")).alias("others"))
    days = days.withColumn("expected", median_of(F.col("others")))
    off = median_of(F.transform("others", lambda v: F.abs(v - F.col("expected"))))
    spread = F.greatest(NORMAL_SPREAD * off, F.sqrt(F.col("expected") + 1))
    days = days.withColumn("score", (F.col("trips") - F.col("expected")) / spread)
    return days.select("PULocationID", "date", "trips", "expected", "score", (F.abs("score") >= threshold).alias("unusual"))
