"""Trip counts and typical values for every combination of filters a dashboard offers."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions import month_start
from ridepulse.operators.stats import group_quantiles

DIMENSIONS = ("month_start", "weekend", "hour", "Borough")
MEDIANS = {"median_miles": "trip_miles", "median_minutes": "trip_duration", "median_fare": "base_passenger_fare"}


def demand_cube(cleaned: DataFrame) -> DataFrame:
    """Trips and exact medians for each subset of month, day type, hour and borough.

    ``cleaned`` holds enriched trips that passed the cleaning rules.  Null means "all": a trip
    with a null dimension is left out of the subsets that use it.  Trips are counted per cell
    and value first, so the 16 subsets multiply those counts and not the trips.
    """
    measures = F.array(*[F.struct(F.lit(n).alias("measure"), F.col(c).cast("double").alias("value")) for n, c in MEDIANS.items()])
    cells = (
        cleaned.withColumn("month_start", month_start("date"))
        .select(*DIMENSIONS, F.inline(measures))
        .groupBy(*DIMENSIONS, "measure", "value")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    subsets = []
    for used in product((False, True), repeat=len(DIMENSIONS)):
        known = F.lit(True)
        for name, use in zip(DIMENSIONS, used):
            known = known & F.col(name).isNotNull() if use else known
        values = [(F.col(n) if use else F.when(F.lit(False), F.col(n))).alias(n) for n, use in zip(DIMENSIONS, used)]
        subsets.append(F.struct(known.alias("known"), *values))
    rows = cells.select("measure", "value", "trips", F.explode(F.array(*subsets)).alias("cell")).where("cell.known")
    rows = rows.select("measure", "value", "trips", *[F.col("cell")[n].alias(n) for n in DIMENSIONS])
    medians = group_quantiles(rows, [*DIMENSIONS, "measure"], "value", {"median": 0.5}, "trips", weight="trips")
    return medians.groupBy(*DIMENSIONS).agg(
        F.max("trips").alias("trips"), *[F.max(F.when(F.col("measure") == n, F.col("median"))).alias(n) for n in MEDIANS]
    )
