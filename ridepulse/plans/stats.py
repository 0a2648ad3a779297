"""Summary, quantile, profile and preview jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.functions import calendar_date, day_name, duration_minutes, hour_of_day, is_weekend, missing_as_null
from ridepulse.operators import demand as D
from ridepulse.operators import stats as S
from ridepulse.operators.cleaning import DEFAULT_RULES, CleaningRules, clean
from ridepulse.plans.common import load_enriched, load_trips

PREVIEW_ORDER = (
    "request_datetime", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID",
    "trip_miles", "trip_time", "base_passenger_fare",
)


def daily_demand_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, spread and quartiles of the daily trip counts."""
    return S.summary(D.daily_demand(load_trips(spark, base_dir)), "trips")


def daily_demand_summary_by_month(spark: SparkSession, base_dir: str, months: tuple[int, ...] = (1, 2)) -> DataFrame:
    """The daily-count summary per month number (any year)."""
    daily = D.daily_demand_by_month(load_trips(spark, base_dir)).where(F.col("month").isin(*months))
    return S.summary(daily, "trips", by=["month"])


def daily_summary_run(spark: SparkSession, base_dir: str, months: tuple[int, ...] = (1, 2)) -> DataFrame:
    """Daily-count summaries overall ('all') and per month number ('1', '2')."""
    daily = D.daily_demand_by_month(load_trips(spark, base_dir))
    scoped = daily.select(F.explode(F.array(F.lit("all"), F.col("month").cast("string"))).alias("scope"), "trips")
    scoped = scoped.where(F.col("scope").isin("all", *[str(m) for m in months]))
    return S.summary(scoped, "trips", by=["scope"])


def _raw_measures(trips: DataFrame) -> DataFrame:
    return trips.select(
        missing_as_null(F.col("trip_miles")).alias("trip_miles"),
        "trip_time",
        duration_minutes(F.col("trip_time")).alias("trip_duration"),
        missing_as_null(F.col("base_passenger_fare")).alias("base_passenger_fare"),
    )


def tail_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact p95, p99 and p99.9 of raw distance and whole-minute duration."""
    m = _raw_measures(load_trips(spark, base_dir))
    return S.exact_quantiles(
        m,
        {("trip_miles",): (F.col("trip_miles"), None), ("trip_duration",): (F.col("trip_duration"), None)},
        ["measure"],
    )


def _stage_series(rules: CleaningRules, with_raw: bool):
    dist = rules.distance_ok()
    both = dist & rules.duration_ok()
    series = {}
    if with_raw:
        series[("raw", "trip_miles")] = (F.col("trip_miles"), F.lit(True))
        series[("raw", "trip_duration")] = (F.col("trip_duration"), F.lit(True))
    series[("distance", "trip_duration")] = (F.col("trip_duration"), dist)
    series[("distance_duration", "trip_duration")] = (F.col("trip_duration"), both)
    series[("distance_duration", "base_passenger_fare")] = (F.col("base_passenger_fare"), both)
    return series


def staged_quantiles(spark: SparkSession, base_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Tail quantiles after the distance cut and after the distance and duration cuts."""
    m = _raw_measures(load_trips(spark, base_dir))
    return S.exact_quantiles(m, _stage_series(rules, False), ["stage", "measure"])


def cleaning_stage_report(spark: SparkSession, base_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows and tail quantiles at each cleaning stage, in one scan."""
    m = _raw_measures(load_trips(spark, base_dir))
    return S.exact_quantiles(m, _stage_series(rules, True), ["stage", "measure"], rows_name="rows").select(
        "stage", "measure", "p", "rows", "value"
    )


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type and missing count of every trip column and the derived calendar columns."""
    trips = load_trips(spark, base_dir)
    t = F.col("request_datetime")
    derived = trips.withColumns(
        {"hour": hour_of_day(t), "day_of_week": day_name(t), "weekend": is_weekend(t), "date": calendar_date(t)}
    )
    return S.column_profile(derived)


def trip_preview(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` trips in a repeatable order."""
    trips = load_trips(spark, base_dir).select(*PREVIEW_ORDER)
    return S.preview(trips, PREVIEW_ORDER, n).select("position", *PREVIEW_ORDER)


def clean_trip_profile_by_borough(spark: SparkSession, base_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Typical distance, duration and fare of cleaned trips per pickup borough.

    Trips are first reduced to one row per borough and fare with a
    distributed aggregate; the means, the exact median fare (weighted by
    those counts) and the fare per mile then come from that reduced table,
    so even a borough holding most trips is summarised from its distinct
    fares rather than from every trip.
    """
    cleaned = clean(load_enriched(spark, base_dir), rules).where(F.col("Borough").isNotNull())
    reduced = cleaned.groupBy("Borough", "base_passenger_fare").agg(
        F.count(F.lit(1)).alias("c"),
        F.sum("trip_miles").alias("miles"),
        F.sum("trip_duration").alias("minutes"),
    )
    fare = F.col("base_passenger_fare")
    return reduced.groupBy("Borough").agg(
        F.sum("c").alias("trips"),
        (F.sum("miles") / F.sum("c")).alias("mean_miles"),
        (F.sum("minutes") / F.sum("c")).alias("mean_duration"),
        (F.sum(fare * F.col("c")) / F.sum("c")).alias("mean_fare"),
        F.percentile(fare, 0.5, F.col("c")).alias("median_fare"),
        F.try_divide(F.sum(fare * F.col("c")), F.sum("miles")).alias("fare_per_mile"),
    )
