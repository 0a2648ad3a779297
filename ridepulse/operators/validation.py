"""Trip records checked for missing, impossible and contradictory values."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.functions import missing_as_null
from ridepulse.operators.demand import in_period
from ridepulse.operators.joins import small_side
from ridepulse.operators.writes import read_table, write_table


def trip_rules(start: _dt.datetime, end: _dt.datetime) -> dict[str, Column]:
    """What makes a record fail each rule; null counts as passing.

    ``known_zone`` tells whether the pickup zone is in the lookup.
    """
    request, pickup, dropoff = (F.col(f"{c}_datetime") for c in ("request", "pickup", "dropoff"))
    miles = missing_as_null("trip_miles")
    ridden = F.timestamp_diff("MICROSECOND", pickup, dropoff)
    return {
        "request_time": request.isNull() | ~in_period(request, start, end),
        "pickup_zone": F.col("known_zone").isNull(),
        "distance": miles.isNull() | (miles < 0),
        "time_order": F.coalesce(request > pickup, F.lit(False)) | F.coalesce(pickup > dropoff, F.lit(False)),
        "duration": F.abs(ridden - F.col("trip_time") * 1_000_000) >= 1_000_000,
    }


def checked_trips(trips: DataFrame, zones: DataFrame, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """All columns of each trip, ``failed_rules`` and ``valid``, which is true if there are none."""
    known = zones.where("LocationID IS NOT NULL").select(F.col("LocationID").alias("__zone"), F.lit(True).alias("known_zone")).distinct()
    matched = trips.join(small_side(known), trips["PULocationID"] == known["__zone"], "left")
    failed = F.array_compact(F.array(*[F.when(fails, F.lit(rule)) for rule, fails in trip_rules(start, end).items()]))
    return matched.withColumn("failed_rules", failed).select(*trips.columns, "failed_rules", (F.size("failed_rules") == 0).alias("valid"))


def split_valid_trips(
    trips: DataFrame, zones: DataFrame, start: _dt.datetime, end: _dt.datetime, table: str, files: Sequence[str]
) -> DataFrame:
    """Write valid and quarantined trips in one pass and count failures per file and rule.

    They lie in ``table``/valid=true and ``table``/valid=false.  Together these hold each trip
    once.  Every one of ``files`` gets its rows, even if it has no trips.
    """
    checked = checked_trips(trips, zones, start, end)
    write_table(checked, table, ["valid"], replace=True)
    stored = read_table(trips.sparkSession, table, checked)
    rules = [*trip_rules(start, end), "any"]
    # counted from the stored lists, whose column is all that is read again
    failures = [F.count_if(F.array_contains("failed_rules", rule)) for rule in rules[:-1]] + [F.count_if(~F.col("valid"))]
    counts = stored.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"), F.array(*failures).alias("failures"))
    every = trips.sparkSession.createDataFrame([(file, k, rule) for file in files for k, rule in enumerate(rules)], "source_file string, place int, rule string")
    none = F.lit(0).cast("long")
    return every.join(F.broadcast(counts), "source_file", "left").select(
        "source_file", "rule", F.coalesce("rows", none).alias("rows"), F.coalesce(F.get("failures", F.col("place")), none).alias("failed")
    )
