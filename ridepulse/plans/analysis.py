"""Statistical tests, clustering and forecasting jobs on demand series."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.functions import day_index, hour_of_day, hour_start, is_weekend
from ridepulse.operators import anomalies
from ridepulse.operators import forecast as FC
from ridepulse.operators import hypothesis as HT
from ridepulse.operators.clustering import kmeans_fixed_point, weekly_shape_vectors
from ridepulse.operators.cleaning import clean
from ridepulse.operators.durations import fit_trip_time, predict_trip_time
from ridepulse.operators.demand import daily_counts_in_period, in_period, period_hours, zone_hour_counts, zone_hour_grid
from ridepulse.operators.weather import latest_weather
from ridepulse.operators.writes import read_table, write_and_read, write_table
from ridepulse.plans.common import FORECAST_START, PERIOD_END, PERIOD_START, load_trips, load_weather
from ridepulse.sources import TRIP_FILES, read_trips, run_folder


def _daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_counts_in_period(load_trips(spark, base_dir), PERIOD_START.date(), PERIOD_END.date())


def _stored(counts: DataFrame, job: str) -> DataFrame:
    """Counts written once, so that a statistic reading them several times scans the trips once."""
    path = run_folder(counts.sparkSession, job) + "/counts"
    write_table(counts, path)
    return read_table(counts.sparkSession, path, counts)


def demand_normality_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shapiro-Wilk and Jarque-Bera tests of the daily trip counts of the study period."""
    return HT.normality_test(_daily(spark, base_dir), "trips")


def weekend_weekday_demand_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank-sum test of weekend against weekday daily demand."""
    daily = _daily(spark, base_dir)
    out = HT.rank_sum_test(daily, "trips", F.weekday("date") >= 5)
    return out.select(
        F.col("n_first").alias("n_weekend"), F.col("n_second").alias("n_weekday"),
        F.col("u_first").alias("u_weekend"), "z", "p_value",
    )


def _hourly_city(spark: SparkSession, base_dir: str) -> DataFrame:
    t = F.col("request_datetime")
    trips = load_trips(spark, base_dir)
    counts = (
        trips.where(in_period(t, PERIOD_START, PERIOD_END))
        .groupBy(hour_start(t).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return period_hours(spark, PERIOD_START, PERIOD_END).join(counts, "hour_start", "left").select(
        "hour_start", F.coalesce("trips", F.lit(0).cast("bigint")).alias("trips")
    )


WEATHER_FEATURES = ("temperature_c", "precipitation_mm", "snowfall_cm", "wind_speed_kmh", "relative_humidity")


def demand_feature_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spearman correlation of hourly city demand with calendar and weather features."""
    hourly = _hourly_city(spark, base_dir)
    weather = (
        latest_weather(load_weather(spark, base_dir))
        .groupBy(F.col("observed_at").alias("hour_start"))
        # rounded so that station averages summed in another order still tie exactly
        .agg(*[F.round(F.avg(F.col(c).cast("double")), 9).alias(c) for c in WEATHER_FEATURES])
    )
    h = F.col("hour_start")
    table = hourly.join(weather, "hour_start", "left").select(
        "trips",
        hour_of_day(h).alias("hour"),
        day_index(h).alias("day_index"),
        is_weekend(h).cast("int").alias("weekend"),
        *WEATHER_FEATURES,
    )
    return HT.spearman(table, "trips", ["hour", "day_index", "weekend", *WEATHER_FEATURES])


def daily_demand_autocorrelation(spark: SparkSession, base_dir: str) -> DataFrame:
    """ACF and PACF of daily demand for lags 1-14 with the significance bound."""
    return HT.autocorrelation(_stored(_daily(spark, base_dir), "daily_demand_autocorrelation"), "date", "trips", 14)


def daily_demand_stationarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller statistic of daily demand (constant, seven lags)."""
    return HT.adf_statistic(_stored(_daily(spark, base_dir), "daily_demand_stationarity"), "date", "trips", 7)


def zone_demand_group_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank-sum test of daily demand in high- against low-demand pickup zones.

    Zones active in the study period are split at the median of their
    total trips (the upper half is 'high'); each zone contributes one value
    per date, zero on dates without trips.
    """
    trips = load_trips(spark, base_dir)
    t = F.col("request_datetime")
    in_p = trips.where(in_period(t, PERIOD_START, PERIOD_END) & F.col("PULocationID").isNotNull())
    daily = in_p.groupBy("PULocationID", t.cast("date").alias("date")).agg(F.count(F.lit(1)).alias("trips"))
    daily = _stored(daily, "zone_demand_group_test")
    totals = daily.groupBy("PULocationID").agg(F.sum("trips").alias("total"))
    cut = totals.agg(F.percentile("total", 0.5).alias("median")).first()["median"]
    zones = totals.select("PULocationID", (F.col("total") > F.lit(cut)).alias("high"))
    grid = zones.select(
        "PULocationID", "high",
        F.explode(F.sequence(F.lit(PERIOD_START.date()), F.date_sub(F.lit(PERIOD_END.date()), 1))).alias("date"),
    )
    values = grid.join(daily, ["PULocationID", "date"], "left").select(
        "high", F.coalesce("trips", F.lit(0)).alias("trips")
    )
    test = HT.rank_sum_test(values, "trips", F.col("high"))
    med = values.agg(
        F.percentile(F.when(F.col("high"), F.col("trips")), 0.5).alias("median_high"),
        F.percentile(F.when(~F.col("high"), F.col("trips")), 0.5).alias("median_low"),
    ).first()
    n_zones = zones.agg(F.count_if("high").alias("zones_high"), F.count_if(~F.col("high")).alias("zones_low")).first()
    return test.select(
        F.lit(n_zones["zones_high"]).cast("bigint").alias("zones_high"),
        F.lit(n_zones["zones_low"]).cast("bigint").alias("zones_low"),
        F.col("n_first").alias("zone_days_high"), F.col("n_second").alias("zone_days_low"),
        F.lit(med["median_high"]).cast("double").alias("median_high"),
        F.lit(med["median_low"]).cast("double").alias("median_low"),
        F.col("u_first").alias("u_high"), "z", "p_value",
    )


def zone_demand_anomalies(spark: SparkSession, base_dir: str, threshold: float = 4.0) -> DataFrame:
    """Dates of the study period on which a zone's demand was unusual for the weekday."""
    return anomalies.zone_demand_anomalies(load_trips(spark, base_dir), PERIOD_START.date(), PERIOD_END.date(), threshold)


def trip_time_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Durations of all cleaned February trips, predicted by a model of January's.

    The model is saved and read back, as a booking service would; the predictions are written.
    """
    folder = run_folder(spark, "trip_time_prediction")
    january, february = (clean(read_trips(spark, base_dir, files=(name,))) for name in TRIP_FILES)
    fit_trip_time(january).save(folder + "/model")
    predicted = predict_trip_time(february, PipelineModel.load(folder + "/model"))
    columns = ["request_datetime", "PULocationID", "DOLocationID", "trip_miles", "trip_time", "predicted_time"]
    return write_and_read(predicted.select(*columns), folder + "/predictions")


def zone_demand_clusters(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Pickup zones clustered by weekly demand shape (k-means fixed point)."""
    vectors = weekly_shape_vectors(load_trips(spark, base_dir), PERIOD_START, PERIOD_END)
    return kmeans_fixed_point(vectors, k)


def seasonal_naive_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """February hourly demand per zone forecast by the same hour a week earlier."""
    return FC.seasonal_naive(load_trips(spark, base_dir), PERIOD_START, FORECAST_START, PERIOD_END)


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-zone error measures of the seasonal-naive February forecast."""
    return FC.backtest(seasonal_naive_forecast(spark, base_dir))


def hourly_zone_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every February zone-hour forecast by a Poisson model learned on January.

    The model's parameter tables and the forecast table are written under
    the run's folder.
    """
    folder = run_folder(spark, "hourly_zone_demand_forecast")
    return forecast_zone_demand(load_trips(spark, base_dir), latest_weather(load_weather(spark, base_dir)), folder)


def forecast_zone_demand(trips: DataFrame, weather: DataFrame, folder: str) -> DataFrame:
    """Fit the model on the trips before the forecast period, write both and return the forecast."""
    spark = trips.sparkSession
    # the training counts (zones x January hours) feed every parameter table and
    # the zone list; written once so the trips are scanned once
    write_table(zone_hour_counts(trips, PERIOD_START, FORECAST_START), f"{folder}/training_counts")
    counts = spark.read.parquet(f"{folder}/training_counts")
    model = FC.fit_demand_model(counts, weather, PERIOD_START, FORECAST_START)
    for name, table in model.items():
        write_table(table, f"{folder}/model/{name}")
    saved = {name: read_table(spark, f"{folder}/model/{name}", table) for name, table in model.items()}
    grid = zone_hour_grid(counts.select("PULocationID").distinct(), FORECAST_START, PERIOD_END)
    forecast = FC.predict_demand(saved, grid, weather).select("PULocationID", "hour_start", "forecast")
    write_table(forecast, f"{folder}/forecast")
    return read_table(spark, f"{folder}/forecast", forecast)


def daily_demand_forecast(spark: SparkSession, base_dir: str, horizon: int = 14) -> DataFrame:
    """City-wide daily demand for the two weeks after the data (Holt-Winters)."""
    return FC.daily_forecast(_daily(spark, base_dir), horizon)
