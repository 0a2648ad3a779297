"""Statistical tests, clustering and forecasts checked against direct computations."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ridepulse.operators import hypothesis as HT
from ridepulse.operators.forecast import holt_winters, seasonal_naive
from ridepulse.operators.weather import latest_weather
from ridepulse.plans import analysis, demand
from ridepulse.plans.common import FORECAST_START, PERIOD_END, PERIOD_START, load_trips, load_weather
from tests.conftest import data_dir


def _daily_series(spark, base):
    rows = demand.daily_demand(spark, base).collect()
    by_date = {r.date: r.trips for r in rows}
    start = dt.date(2024, 1, 1)
    return [by_date.get(start + dt.timedelta(days=i), 0) for i in range(60)], start


def _avg_ranks(x):
    return pd.Series(x).rank(method="average").to_numpy()


def test_rank_sum_matches_direct_formula(spark, sf001):
    x, start = _daily_series(spark, sf001)
    weekend = np.array([(start + dt.timedelta(days=i)).weekday() >= 5 for i in range(60)])
    ranks = _avg_ranks(x)
    n1, n2, n = weekend.sum(), (~weekend).sum(), 60
    u = ranks[weekend].sum() - n1 * (n1 + 1) / 2
    _, t = np.unique(x, return_counts=True)
    s = math.sqrt(n1 * n2 / 12 * ((n + 1) - (t**3 - t).sum() / (n * (n - 1))))
    z = (u - n1 * n2 / 2 - 0.5 * np.sign(u - n1 * n2 / 2)) / s
    p = min(1.0, math.erfc(abs(z) / math.sqrt(2)))
    r = analysis.weekend_weekday_demand_test(spark, sf001).first()
    assert (r.n_weekend, r.n_weekday) == (n1, n2)
    assert r.u_weekend == pytest.approx(u) and r.z == pytest.approx(z) and r.p_value == pytest.approx(p)


def test_autocorrelation_matches_yule_walker(spark, sf001):
    x, _ = _daily_series(spark, sf001)
    x = np.array(x, dtype=float)
    d = x - x.mean()
    acf = np.array([np.sum(d[: 60 - k] * d[k:]) / np.sum(d * d) for k in range(1, 15)])
    pacf = []
    for k in range(1, 15):
        r = np.concatenate([[1.0], acf])
        toeplitz = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        pacf.append(np.linalg.solve(toeplitz, acf[:k])[-1])
    rows = analysis.daily_demand_autocorrelation(spark, sf001).orderBy("lag").collect()
    assert np.allclose([r.acf for r in rows], acf)
    assert np.allclose([r.pacf for r in rows], pacf)
    assert rows[0].bound == pytest.approx(1.96 / math.sqrt(60))


def test_adf_matches_least_squares(spark, sf001):
    x, _ = _daily_series(spark, sf001)
    x = np.array(x, dtype=float)
    d = np.diff(x, prepend=np.nan)
    rows, target = [], []
    for t in range(8, 60):
        rows.append([1.0, x[t - 1]] + [d[t - k] for k in range(1, 8)])
        target.append(d[t])
    X, y = np.array(rows), np.array(target)
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    sigma2 = resid @ resid / (len(y) - 9)
    se = math.sqrt(sigma2 * np.linalg.inv(X.T @ X)[1, 1])
    r = analysis.daily_demand_stationarity(spark, sf001).first()
    assert (r.lags, r.n_obs) == (7, 52)
    assert r.statistic == pytest.approx(beta[1] / se, rel=1e-6)


def test_spearman_matches_pandas(spark):
    rng = np.random.default_rng(5)
    y = rng.integers(0, 20, 300)
    a = np.round(y + rng.normal(0, 5, 300), 0)
    c = np.full(300, 3.0)
    pdf = pd.DataFrame({"y": y.astype(float), "a": a, "c": c})
    pdf.loc[::7, "a"] = np.nan
    df = spark.createDataFrame(pdf)
    got = {r.feature: r for r in HT.spearman(df, "y", ["a", "c"]).collect()}
    keep = pdf["a"].notna()
    want = pd.Series(y[keep]).rank().corr(pd.Series(a[keep]).rank())
    assert got["a"].n == keep.sum() and got["a"].rho == pytest.approx(want)
    assert got["c"].rho is None


def test_normality_test_separates_shapes(spark):
    rng = np.random.default_rng(11)
    normal = spark.createDataFrame([(float(v),) for v in rng.normal(100, 10, 200)], "trips double")
    skewed = spark.createDataFrame([(float(v),) for v in rng.exponential(10, 200)], "trips double")
    a = HT.normality_test(normal, "trips").first()
    b = HT.normality_test(skewed, "trips").first()
    assert 0.95 < a.shapiro_w <= 1 and a.shapiro_p_value > 0.01
    assert b.shapiro_w < a.shapiro_w and b.shapiro_p_value < 0.001
    assert b.jarque_bera_p_value < 0.001


def test_normality_job_runs(spark, sf001):
    r = analysis.demand_normality_test(spark, sf001).first()
    assert r.n == 60 and 0 < r.shapiro_w <= 1 and 0 <= r.shapiro_p_value <= 1


def test_clusters_are_a_fixed_point(spark, sf001):
    from ridepulse.operators.clustering import weekly_shape_vectors
    from ridepulse.plans.common import PERIOD_END, PERIOD_START, load_trips

    vectors = {r.PULocationID: np.array(r.shape) for r in weekly_shape_vectors(load_trips(spark, sf001), PERIOD_START, PERIOD_END).collect()}
    result = {r.PULocationID: (r.cluster, r.distance) for r in analysis.zone_demand_clusters(spark, sf001).collect()}
    assert set(result) == set(vectors)
    clusters = sorted({c for c, _ in result.values()})
    assert clusters == list(range(4))
    centroids = {c: np.mean([vectors[z] for z, (cc, _) in result.items() if cc == c], axis=0) for c in clusters}
    firsts = [min(z for z, (cc, _) in result.items() if cc == c) for c in clusters]
    assert firsts == sorted(firsts)
    for z, (c, dist) in result.items():
        d = {k: np.linalg.norm(vectors[z] - centroids[k]) for k in clusters}
        assert d[c] <= min(d.values()) + 1e-9
        assert dist == pytest.approx(d[c], abs=1e-9)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_model_forecast_beats_seasonal_naive(spark, request, folder):
    base = request.getfixturevalue(folder)
    naive = analysis.seasonal_naive_forecast(spark, base)
    model = analysis.hourly_zone_demand_forecast(spark, base)
    assert model.count() == naive.count()
    j = model.join(naive.select("PULocationID", "hour_start", "actual", F.col("forecast").alias("nf")), ["PULocationID", "hour_start"])
    r = j.agg(
        F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("m"),
        F.sum(F.abs(F.col("nf") - F.col("actual"))).alias("n"),
        F.min("forecast").alias("lo"),
    ).first()
    assert r.lo >= 0 and r.m <= 0.9 * r.n


@pytest.mark.parametrize("zones", [1, 8])
def test_model_forecast_holds_at_high_counts(spark, tmp_path, zones):
    base = data_dir("sf0.1")
    trips = load_trips(spark, base).withColumn("PULocationID", F.pmod("PULocationID", F.lit(zones)))
    naive = seasonal_naive(trips, PERIOD_START, FORECAST_START, PERIOD_END).withColumnRenamed("forecast", "naive")
    model = analysis.forecast_zone_demand(trips, latest_weather(load_weather(spark, base)), str(tmp_path))
    errors = model.join(naive, ["PULocationID", "hour_start"]).agg(
        F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("model"),
        F.sum(F.abs(F.col("naive") - F.col("actual"))).alias("naive"),
    ).first()
    assert errors.model <= 0.9 * errors.naive


def test_naive_forecast_grid(spark, sf001):
    df = analysis.seasonal_naive_forecast(spark, sf001)
    per_zone = df.groupBy("PULocationID").count().agg(F.min("count"), F.max("count")).first()
    assert tuple(per_zone) == (696, 696)


def test_holt_winters_follows_weekly_pattern():
    pattern = np.array([10, 12, 14, 13, 15, 30, 25], dtype=float)
    y = np.tile(pattern, 8)
    fc, sigma, _ = holt_winters(y, 7, 14)
    assert np.allclose(fc, np.tile(pattern, 2), atol=1e-6) and sigma < 1e-6


def test_a_series_without_two_seasons_is_refused():
    with pytest.raises(ValueError):
        holt_winters(np.arange(13.0), 7, 14)


def test_daily_forecast_job(spark, sf001):
    rows = analysis.daily_demand_forecast(spark, sf001).orderBy("horizon").collect()
    assert len(rows) == 14 and rows[0].date == dt.date(2024, 3, 1)
    assert all(r.lower_95 <= r.forecast <= r.upper_95 for r in rows)


def test_zone_group_test_job(spark, sf001):
    r = analysis.zone_demand_group_test(spark, sf001).first()
    assert r.zones_high + r.zones_low > 0 and r.zone_days_high == 60 * r.zones_high
    assert r.median_high >= r.median_low and 0 <= r.p_value <= 1
