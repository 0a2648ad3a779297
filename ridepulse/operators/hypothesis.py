"""Statistical tests and serial-dependence measures of demand series.

The series (daily or hourly counts) are built by Spark aggregates, so they
hold one row per calendar unit however many trips there are.  Rank
statistics work on value counts: ties collapse into one row per distinct
value, and cumulative counts over those rows give average ranks.  Only the
final few numbers of a test pass through a small Python helper.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.functions.normal import normal_cdf_value, normal_ppf_value, two_sided_p


def average_ranks(df: DataFrame, value: str, by: Sequence[str] = (), rank: str = "rank") -> DataFrame:
    """Add the 1-based ascending rank of ``value`` within ``by``, ties getting their average."""
    w_all = Window.partitionBy(*by) if by else Window.partitionBy()
    w_ord = w_all.orderBy(value)
    w_tie = Window.partitionBy(*by, value)
    first = F.rank().over(w_ord)
    ties = F.count(F.lit(1)).over(w_tie)
    return df.withColumn(rank, first + (ties - 1) / 2.0)


def rank_sum_test(df: DataFrame, value: str, in_first: Column) -> DataFrame:
    """Mann-Whitney rank-sum test of the first sample against the rest.

    Normal approximation with tie correction and continuity correction.
    Returns one row: n_first, n_second, u_first, z, p_value.  Ranks come
    from one row per distinct value, so a long series costs its distinct
    values only.
    """
    counts = (
        df.select(F.col(value).alias("v"), in_first.cast("int").alias("a"))
        .groupBy("v")
        .agg(F.count(F.lit(1)).alias("t"), F.sum("a").alias("na"))
    )
    w = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("before", F.coalesce(F.sum("t").over(w), F.lit(0))).withColumn(
        "avg_rank", F.col("before") + (F.col("t") + 1) / 2.0
    )
    agg = ranked.agg(
        F.sum("t").alias("n"),
        F.sum("na").alias("n1"),
        F.sum(F.col("na") * F.col("avg_rank")).alias("r1"),
        F.sum(F.col("t") ** 3 - F.col("t")).alias("ties"),
    )
    n, n1 = F.col("n").cast("double"), F.col("n1").cast("double")
    n2 = n - n1
    u = F.col("r1") - n1 * (n1 + 1) / 2
    m = n1 * n2 / 2
    s = F.sqrt(n1 * n2 / 12 * ((n + 1) - F.col("ties") / (n * (n - 1))))
    z = F.when(s > 0, (u - m - 0.5 * F.signum(u - m)) / s)
    out = agg.select(
        F.col("n1").cast("bigint").alias("n_first"),
        (F.col("n") - F.col("n1")).cast("bigint").alias("n_second"),
        u.alias("u_first"),
        z.alias("z"),
    )
    return out.withColumn("p_value", two_sided_p(F.col("z")))


def spearman(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Rank correlation of ``target`` with each feature over rows where it is non-null.

    Returns (feature, n, rho); rho is null when either ranking is constant.
    """
    long = df.select(
        F.col(target).cast("double").alias("y"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features])).alias("e"),
    ).select("e.feature", "e.x", "y").where(F.col("x").isNotNull() & ~F.isnan("x"))
    ranked = average_ranks(average_ranks(long, "x", ["feature"], "rx"), "y", ["feature"], "ry")
    stats = ranked.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("rx", "ry").alias("cov"),
        F.stddev_pop("rx").alias("sx"),
        F.stddev_pop("ry").alias("sy"),
    ).withColumn("rho", F.try_divide(F.col("cov"), F.col("sx") * F.col("sy")))
    names = df.sparkSession.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, _order int")
    return names.join(stats, "feature", "left").select(
        "feature",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.when((F.col("sx") > 0) & (F.col("sy") > 0), F.nanvl("rho", F.lit(None).cast("double"))).alias("rho"),
    )


def autocorrelation(series: DataFrame, order: str, value: str, max_lag: int = 14) -> DataFrame:
    """Sample ACF and PACF (Durbin-Levinson) for lags 1..max_lag with the 1.96/sqrt(n) bound.

    ``series`` holds one row per time step (ordered by ``order``).  The lag
    products come from a self-join on the step index; the PACF recursion
    runs on the ``max_lag`` autocorrelations alone.
    """
    w = Window.orderBy(order)
    x = series.select(F.row_number().over(w).alias("t"), F.col(value).cast("double").alias("x"))
    stats = x.agg(F.avg("x").alias("m"), F.count(F.lit(1)).alias("n"))
    m_n = stats.first()
    m, n = (m_n["m"], m_n["n"]) if m_n["n"] else (None, 0)
    c = x.select("t", (F.col("x") - F.lit(m)).alias("d"))
    denom = c.agg(F.sum(F.col("d") ** 2).alias("s")).first()["s"]
    lags = c.select(F.col("t"), F.col("d"), F.explode(F.sequence(F.lit(1), F.lit(max_lag))).alias("lag"))
    ahead = c.select(F.col("t").alias("t2"), F.col("d").alias("d2"))
    sums = (
        lags.join(ahead, F.col("t") + F.col("lag") == F.col("t2"))
        .groupBy("lag")
        .agg(F.sum(F.col("d") * F.col("d2")).alias("num"))
    )
    spark = series.sparkSession
    all_lags = spark.range(1, max_lag + 1).select(F.col("id").cast("int").alias("lag"))
    acf = all_lags.join(sums, "lag", "left").select(
        "lag",
        (F.when(F.lit(denom is not None and denom > 0), F.coalesce("num", F.lit(0.0)) / F.lit(denom or 1.0))).alias("acf"),
    )

    def pacf(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lag")
        r = pdf["acf"].to_numpy(dtype=float)
        out = np.full(len(r), np.nan)
        if len(r) and not np.isnan(r).any():
            phi = np.zeros((len(r) + 1, len(r) + 1))
            for k in range(1, len(r) + 1):
                if k == 1:
                    phi[1, 1] = r[0]
                else:
                    num = r[k - 1] - sum(phi[k - 1, j] * r[k - j - 1] for j in range(1, k))
                    den = 1 - sum(phi[k - 1, j] * r[j - 1] for j in range(1, k))
                    phi[k, k] = num / den if den != 0 else np.nan
                    for j in range(1, k):
                        phi[k, j] = phi[k - 1, j] - phi[k, k] * phi[k - 1, k - j]
                out[k - 1] = phi[k, k]
        # a constant series has no autocorrelation at all: every column is null
        bound = 1.96 / math.sqrt(n) if n and not np.isnan(r).any() else np.nan
        return pd.DataFrame(
            {"lag": pdf["lag"].astype("int32"), "acf": pdf["acf"], "pacf": out, "bound": np.full(len(r), bound)}
        )

    return acf.groupBy(F.lit(1).alias("_series")).applyInPandas(
        pacf, "lag int, acf double, pacf double, bound double"
    )


# Coefficients of Royston's (1992, 1995) approximation to the Shapiro-Wilk
# weights and to the null distribution of W.
_SW_AN = (0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_SW_AN1 = (0.042981, -0.293762, -1.752461, 5.682633, -3.582633)


def shapiro_wilk(values: np.ndarray) -> tuple[float, float]:
    """Shapiro-Wilk W and its p-value by Royston's approximation (4 <= n <= 5000)."""
    x = np.sort(np.asarray(values, dtype=float))
    n = len(x)
    if n < 4 or np.ptp(x) == 0:
        return float("nan"), float("nan")
    m = np.array([normal_ppf_value((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    mm = float(np.sum(m**2))
    u = 1.0 / math.sqrt(n)
    c = m / math.sqrt(mm)
    a = np.zeros(n)
    an = c[-1] + sum(k * u ** (i + 1) for i, k in enumerate(_SW_AN))
    if n > 5:
        an1 = c[-2] + sum(k * u ** (i + 1) for i, k in enumerate(_SW_AN1))
        phi = (mm - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an**2 - 2 * an1**2)
        a[2:-2] = m[2:-2] / math.sqrt(phi)
        a[-1], a[-2], a[0], a[1] = an, an1, -an, -an1
    else:
        phi = (mm - 2 * m[-1] ** 2) / (1 - 2 * an**2)
        a[1:-1] = m[1:-1] / math.sqrt(phi)
        a[-1], a[0] = an, -an
    w = float(np.dot(a, x) ** 2 / np.sum((x - x.mean()) ** 2))
    w = min(w, 1.0)
    if n >= 12:
        ln = math.log(n)
        mu = 0.0038915 * ln**3 - 0.083751 * ln**2 - 0.31082 * ln - 1.5861
        sigma = math.exp(0.0030302 * ln**2 - 0.082676 * ln - 0.4803)
        z = (math.log(1 - w) - mu) / sigma if w < 1 else -float("inf")
    else:
        gamma = 0.459 * n - 2.273
        mu = 0.5440 - 0.39978 * n + 0.025054 * n**2 - 0.0006714 * n**3
        sigma = math.exp(1.3822 - 0.77857 * n + 0.062767 * n**2 - 0.0020322 * n**3)
        z = (-math.log(gamma - math.log(1 - w)) - mu) / sigma if w < 1 else -float("inf")
    p = 1.0 - normal_cdf_value(z) if math.isfinite(z) else 1.0
    return w, p


def normality_test(series: DataFrame, value: str) -> DataFrame:
    """Shapiro-Wilk and Jarque-Bera tests of one series, with its moments.

    The series holds one row per calendar unit (built by a Spark
    aggregate), so the test runs as one small pandas task over it.
    """

    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf[value].dropna().to_numpy(dtype=float)
        n = len(x)
        mean = float(x.mean()) if n else float("nan")
        std = float(x.std(ddof=1)) if n > 1 else float("nan")
        m2 = float(((x - mean) ** 2).mean()) if n else float("nan")
        skew = float(((x - mean) ** 3).mean() / m2**1.5) if n and m2 > 0 else float("nan")
        kurt = float(((x - mean) ** 4).mean() / m2**2 - 3.0) if n and m2 > 0 else float("nan")
        w, p = shapiro_wilk(x)
        jb = n / 6.0 * (skew**2 + kurt**2 / 4.0) if n and m2 > 0 else float("nan")
        return pd.DataFrame(
            {
                "n": [n], "mean": [mean], "std": [std], "skewness": [skew], "excess_kurtosis": [kurt],
                "shapiro_w": [w], "shapiro_p_value": [p], "jarque_bera": [jb],
                "jarque_bera_p_value": [math.exp(-jb / 2.0) if math.isfinite(jb) else float("nan")],
            }
        )

    schema = (
        "n bigint, mean double, std double, skewness double, excess_kurtosis double, shapiro_w double, "
        "shapiro_p_value double, jarque_bera double, jarque_bera_p_value double"
    )
    return series.select(value).groupBy(F.lit(1).alias("_series")).applyInPandas(test, schema)


def adf_statistic(series: DataFrame, order: str, value: str, lags: int = 7) -> DataFrame:
    """Augmented Dickey-Fuller t statistic with a constant and ``lags`` lagged differences.

    Regresses d_t on 1, x_{t-1}, d_{t-1}..d_{t-lags} by ordinary least
    squares (Spark ML, normal equations) and divides the x_{t-1}
    coefficient by its standard error.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    w = Window.orderBy(order)
    x = series.select(F.col(order), F.col(value).cast("double").alias("x"))
    x = x.withColumn("x1", F.lag("x", 1).over(w)).withColumn("d", F.col("x") - F.col("x1"))
    for k in range(1, lags + 1):
        x = x.withColumn(f"d{k}", F.lag("d", k).over(w))
    cols = ["x1"] + [f"d{k}" for k in range(1, lags + 1)]
    rows = x.where(F.col(f"d{lags}").isNotNull())
    data = VectorAssembler(inputCols=cols, outputCol="features").transform(rows)
    model = LinearRegression(featuresCol="features", labelCol="d", solver="normal", regParam=0.0,
                             fitIntercept=True, standardization=False).fit(data)
    summary = model.summary
    spark = series.sparkSession
    return spark.createDataFrame(
        [(lags, int(summary.numInstances), float(summary.tValues[0]))], "lags int, n_obs int, statistic double"
    )
