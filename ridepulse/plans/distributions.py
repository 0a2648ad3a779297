"""Histogram, pair-grid and density jobs: the numbers behind each chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ridepulse.functions import duration_minutes, missing_as_null
from ridepulse.operators import distributions as H
from ridepulse.operators.cleaning import DEFAULT_RULES, CleaningRules, clean
from ridepulse.operators.writes import read_table, write_table
from ridepulse.plans.common import load_enriched, load_trips
from ridepulse.sources import run_folder


def _with_duration(trips: DataFrame) -> DataFrame:
    return trips.withColumn("trip_duration", duration_minutes(F.col("trip_time")))


def _stage_series(rules: CleaningRules) -> dict:
    dist = rules.distance_ok()
    both = dist & rules.duration_ok()
    return {
        "distance|trip_miles": (F.col("trip_miles"), dist),
        "distance_duration|trip_duration": (F.col("trip_duration"), both),
        "distance_duration|base_passenger_fare": (F.col("base_passenger_fare"), both),
        "clean|base_passenger_fare": (F.col("base_passenger_fare"), rules.all_ok()),
    }


def value_histograms(spark: SparkSession, base_dir: str, bins: int = 50, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """50-bin histograms of distance, duration and fare at the cleaning stages."""
    h = H.histogram(_with_duration(load_trips(spark, base_dir)), _stage_series(rules), bins)
    parts = F.split(F.col("series"), r"\|")
    return h.select(
        parts[0].alias("stage"), parts[1].alias("measure"), "bin", "lo", "hi", "n"
    )


def _group_size_histograms(trips: DataFrame, bins: int) -> DataFrame:
    """Histograms of how often each duration and each distance occurs; reads the trips once."""
    miles = missing_as_null("trip_miles")
    values = {
        "duration": duration_minutes("trip_time").cast("double"),
        "distance": F.when(miles == 0, F.lit(0.0)).otherwise(miles),
    }
    entries = F.array(*[F.struct(F.lit(s).alias("s"), v.alias("value")) for s, v in values.items()])
    sizes = trips.select(F.explode(entries).alias("e")).where("e.value IS NOT NULL")
    sizes = sizes.groupBy("e.s", "e.value").agg(F.count(F.lit(1)).alias("trips"))
    path = run_folder(trips.sparkSession, "group_sizes") + "/sizes"
    write_table(sizes, path)
    series = {s: (F.col("trips"), F.col("s") == s) for s in values}
    return H.histogram(read_table(trips.sparkSession, path, sizes), series, bins)


def frequency_histograms(spark: SparkSession, base_dir: str, bins: int = 50) -> DataFrame:
    """50-bin histograms of the per-value group sizes of duration and distance."""
    return _group_size_histograms(load_trips(spark, base_dir), bins)


def distribution_chart_run(spark: SparkSession, base_dir: str, bins: int = 50, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Every histogram the analysis draws, as one table of bins per chart.

    The trips are read twice: once to count group sizes and observe the ranges
    of the measures on the way, once to fill the bins.
    """
    trips = _with_duration(load_trips(spark, base_dir))
    series = _stage_series(rules)
    seen = Observation("measure ranges")
    sizes = _group_size_histograms(trips.observe(seen, *H.range_columns(series)), bins)
    stages = H.histogram(trips, series, bins, ranges=H.ranges_of(seen.get, series))
    names = {
        "distance|trip_miles": "miles_distance",
        "distance_duration|trip_duration": "duration_distance_duration",
        "distance_duration|base_passenger_fare": "fare_distance_duration",
        "clean|base_passenger_fare": "fare_clean",
        "duration": "duration_group_sizes",
        "distance": "distance_group_sizes",
    }
    mapping = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    return stages.unionByName(sizes).select(mapping[F.col("series")].alias("chart"), "bin", "lo", "hi", "n")


def _cleaned_zoned(spark: SparkSession, base_dir: str, rules: CleaningRules) -> DataFrame:
    return clean(load_enriched(spark, base_dir), rules)


def pair_grid(spark: SparkSession, base_dir: str, bins: int = 20, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Joint binned counts of each measure pair per pickup zone, cleaned trips."""
    return H.pair_grid(_cleaned_zoned(spark, base_dir, rules), "Zone", bins=bins)


def zone_density(spark: SparkSession, base_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Kernel density of each measure per pickup zone, cleaned trips."""
    return H.zone_density(_cleaned_zoned(spark, base_dir, rules), "Zone")
