"""Demand forecasts: seasonal-naive baseline, a Poisson demand model and a
classical daily model, with error measures.

Zone-hour counts are built by grouped aggregates and laid on a gap-free
zone x hour grid generated per zone (no join produces the grid), so every
table here is bounded by zones x hours whatever the number of trips.
"""

from __future__ import annotations

import datetime as _dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.functions import missing_as_null, ntz
from ridepulse.operators.demand import hours_of, in_period, zone_hour_counts

WEEK = _dt.timedelta(days=7)


def active_zones(trips: DataFrame, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """Non-null pickup zones with at least one trip requested in [start, end)."""
    t = F.col("request_datetime")
    return trips.where(in_period(t, start, end) & F.col("PULocationID").isNotNull()).select("PULocationID").distinct()


def seasonal_naive(trips: DataFrame, train_start: _dt.datetime, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """Forecast each zone-hour in [start, end) by the count one week earlier.

    Zones are those active in [train_start, start).  Returns
    (PULocationID, hour_start, forecast, actual), zeros where no trips.
    One pass counts zone-hours over [train_start, end); each zone's counts
    become an hour map from which both the lagged forecast and the actual
    count are read, so no join is needed.
    """
    counts = zone_hour_counts(trips, min(train_start, start - WEEK), end)
    active = F.max(F.when(F.col("hour_start") >= ntz(train_start), F.col("hour_start") < ntz(start)))
    maps = counts.groupBy("PULocationID").agg(
        F.map_from_entries(F.collect_list(F.struct("hour_start", "trips"))).alias("hours"),
        F.coalesce(active, F.lit(False)).alias("active"),
    )
    week = F.expr("INTERVAL 7 DAYS")
    return (
        maps.where("active")
        .select("PULocationID", "hours", F.explode(hours_of(start, end)).alias("hour_start"))
        .select(
            "PULocationID",
            "hour_start",
            F.coalesce(F.element_at("hours", F.col("hour_start") - week), F.lit(0).cast("bigint")).alias("forecast"),
            F.coalesce(F.element_at("hours", F.col("hour_start")), F.lit(0).cast("bigint")).alias("actual"),
        )
    )


def backtest(forecasts: DataFrame, by: str = "PULocationID") -> DataFrame:
    """Per-zone hours, actual total, absolute error, MAE, RMSE and WAPE."""
    err = F.col("forecast") - F.col("actual")
    agg = forecasts.groupBy(by).agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum("actual").cast("bigint").alias("actual_total"),
        F.sum(F.abs(err)).alias("abs_error"),
        F.avg(err * err).alias("_mse"),
    )
    return agg.select(
        by, "hours", "actual_total",
        F.col("abs_error").cast("bigint").alias("abs_error"),
        (F.col("abs_error") / F.col("hours")).alias("mae"),
        F.sqrt("_mse").alias("rmse"),
        F.when(F.col("actual_total") != 0, F.col("abs_error") / F.col("actual_total")).alias("wape"),
    )


def _hour_of_week(c: F.Column) -> F.Column:
    return F.weekday(c) * 24 + F.hour(c)


def poisson_median(lam: F.Column) -> F.Column:
    """Median of a Poisson(lam) count, the forecast that minimizes absolute error.

    Uses the bound lam - ln 2 <= median < lam + 1/3 with the usual
    correction; zero for lam < ln 2.
    """
    return F.when(lam < math.log(2.0), F.lit(0.0)).otherwise(F.floor(lam + 1.0 / 3.0 - 0.02 / lam))


def wet_hours(weather_latest: DataFrame) -> DataFrame:
    """Hours whose previous hour had precipitation or snow at any station."""
    none = F.lit(0.0)
    prev = weather_latest.groupBy("observed_at").agg(
        (F.max(F.coalesce(missing_as_null("precipitation_mm"), none) + F.coalesce(missing_as_null("snowfall_cm"), none)) > 0).alias("wet")
    )
    return prev.select((F.col("observed_at") + F.expr("INTERVAL 1 HOUR")).alias("hour_start"), "wet")


def fit_demand_model(counts: DataFrame, weather_latest: DataFrame, train_start: _dt.datetime,
                     train_end: _dt.datetime) -> dict[str, DataFrame]:
    """Fit a multiplicative Poisson model of zone-hour demand on [train_start, train_end).

    ``counts`` holds trips per (PULocationID, hour_start) of the training
    period, as :func:`ridepulse.operators.demand.zone_hour_counts` gives.

    rate(zone, hour) = share(zone) x weekly_profile(hour of week) x wet_factor(hour)

    * share: the zone's fraction of training trips;
    * weekly_profile: trips over all zones for each of the 168 weekday-hours:
      the median day of its day type (weekend or not), which one odd day
      doesn't move, times the hour's part of all trips of that day type;
    * wet_factor: actual over profile-expected trips in training hours after
      a wet hour and after a dry one, relative to all hours (weather observed
      before the forecast hour).

    The three parameter tables are the model; they hold one row per zone,
    per weekday-hour and per weather state, and all come from ``counts``.
    """
    from ridepulse.operators.demand import period_hours

    zone = counts.groupBy("PULocationID").agg(F.sum("trips").alias("n"))
    share = zone.select("PULocationID", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))
    city = counts.groupBy("hour_start").agg(F.sum("trips").alias("trips"))
    hours = period_hours(counts.sparkSession, train_start, train_end)
    city_full = hours.join(city, "hour_start", "left").select(
        "hour_start", _hour_of_week(F.col("hour_start")).alias("how"), F.coalesce("trips", F.lit(0)).alias("trips")
    )
    typed = city_full.withColumn("weekend", F.col("how") >= 5 * 24)
    days = typed.groupBy("weekend", F.col("hour_start").cast("date")).agg(F.sum("trips").alias("trips"))
    level = days.groupBy("weekend").agg(F.median("trips").alias("level"), F.sum("trips").alias("total"))
    weekdays = F.when(F.col("weekend"), F.sequence(F.lit(5), F.lit(6))).otherwise(F.sequence(F.lit(0), F.lit(4)))
    profile = (
        typed.groupBy("weekend", (F.col("how") % 24).alias("hour"))
        .agg(F.sum("trips").alias("trips"))
        .join(level, "weekend")
        .select("hour", F.coalesce(F.try_divide(F.col("level") * F.col("trips"), "total"), F.lit(0.0)).alias("profile"), F.explode(weekdays).alias("day"))
        .select((F.col("day") * 24 + F.col("hour")).alias("how"), "profile")
    )
    scored = (
        city_full.join(F.broadcast(profile), "how")
        .join(wet_hours(weather_latest), "hour_start", "left")
        .withColumn("wet", F.coalesce("wet", F.lit(False)))
    )
    states = scored.groupBy("wet").agg(F.sum("trips").alias("n"), F.sum("profile").alias("expected"))
    every = Window.partitionBy()
    factor = states.select(
        "wet",
        F.try_divide(
            F.col("n") * F.sum("expected").over(every), F.col("expected") * F.sum("n").over(every)
        ).alias("factor"),
    )
    return {"zone_share": share, "weekly_profile": profile, "wet_factor": factor}


def predict_demand(model: dict[str, DataFrame], grid: DataFrame, weather_latest: DataFrame) -> DataFrame:
    """Expected rate and median forecast for every (PULocationID, hour_start) of ``grid``.

    The parameter tables are bounded by zones, 168 weekday-hours and two
    weather states, so they are broadcast.
    """
    return (
        grid.withColumn("how", _hour_of_week(F.col("hour_start")))
        .join(F.broadcast(model["zone_share"]), "PULocationID", "left")
        .join(F.broadcast(model["weekly_profile"]), "how", "left")
        .join(wet_hours(weather_latest), "hour_start", "left")
        .withColumn("wet", F.coalesce("wet", F.lit(False)))
        .join(F.broadcast(model["wet_factor"]), "wet", "left")
        .select(
            "PULocationID", "hour_start",
            (F.coalesce("share", F.lit(0.0)) * F.coalesce("profile", F.lit(0.0)) * F.coalesce("factor", F.lit(1.0))).alias("rate"),
        )
        .withColumn("forecast", poisson_median(F.col("rate")))
    )


def holt_winters(values: np.ndarray, period: int, horizon: int) -> tuple[np.ndarray, float, tuple[float, float, float]]:
    """Additive Holt-Winters fitted by a grid search on one-step squared error.

    Returns the ``horizon`` forecasts, the one-step residual standard
    deviation and the chosen (alpha, beta, gamma).
    """
    y = np.asarray(values, dtype=float)
    n = len(y)
    if n < 2 * period:
        raise ValueError(f"{n} values are too few to learn a season of {period}; give at least {2 * period}")
    grid = np.linspace(0.05, 0.95, 10)
    best = None
    for a in grid:
        for b in (0.0, 0.05, 0.1, 0.2):
            for g in (0.05, 0.1, 0.2, 0.3, 0.5):
                level = y[:period].mean()
                trend = (y[period:2 * period].mean() - y[:period].mean()) / period
                season = list(y[:period] - level)
                sse = 0.0
                for t in range(period, n):
                    pred = level + trend + season[t - period]
                    err = y[t] - pred
                    sse += err * err
                    new_level = a * (y[t] - season[t - period]) + (1 - a) * (level + trend)
                    trend = b * (new_level - level) + (1 - b) * trend
                    season.append(g * (y[t] - new_level) + (1 - g) * season[t - period])
                    level = new_level
                if best is None or sse < best[0]:
                    best = (sse, (a, b, g), level, trend, season)
    sse, params, level, trend, season = best
    fc = np.array([level + (h + 1) * trend + season[n - period + (h % period)] for h in range(horizon)])
    sigma = math.sqrt(sse / max(1, n - period))
    return fc, sigma, params


def daily_forecast(daily: DataFrame, horizon: int = 14, period: int = 7) -> DataFrame:
    """Forecast a daily series ``horizon`` days past its last date (Holt-Winters, weekly season).

    ``daily`` is (date, trips) with one row per date; the model runs as one
    small pandas task over that calendar-bounded series.
    """

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        fc, sigma, (a, b, g) = holt_winters(pdf["trips"].to_numpy(dtype=float), period, horizon)
        last = pd.Timestamp(pdf["date"].iloc[-1])
        dates = [(last + pd.Timedelta(days=h + 1)).date() for h in range(horizon)]
        return pd.DataFrame(
            {
                "date": dates,
                "horizon": np.arange(1, horizon + 1, dtype="int32"),
                "forecast": fc,
                "lower_95": fc - 1.96 * sigma * np.sqrt(np.arange(1, horizon + 1)),
                "upper_95": fc + 1.96 * sigma * np.sqrt(np.arange(1, horizon + 1)),
                "alpha": a,
                "beta": b,
                "gamma": g,
            }
        )

    schema = "date date, horizon int, forecast double, lower_95 double, upper_95 double, alpha double, beta double, gamma double"
    return daily.groupBy(F.lit(1).alias("_series")).applyInPandas(fit, schema)
