"""Approximate answers in one bounded-memory pass.

Spark's sketch aggregates merge partial per-partition states, so memory
per task is fixed by the requested accuracy rather than by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.functions import missing_as_null


def approx_distinct_by(df: DataFrame, by: dict[str, Column], value: Column, rsd: float = 0.01,
                       count_name: str = "trips", estimate_name: str = "estimate") -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct non-null ``value`` per group."""
    keyed = df.select(*[c.alias(k) for k, c in by.items()], value.alias("_v"))
    not_null = None
    for k in by:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    return keyed.where(not_null).groupBy(*by).agg(
        F.count(F.lit(1)).alias(count_name),
        F.approx_count_distinct("_v", rsd).cast("bigint").alias(estimate_name),
    )


def approx_group_quantiles(df: DataFrame, by: str, value: Column, probs: Sequence[float],
                           names: Sequence[str], accuracy: int = 1000, count_name: str = "trips") -> DataFrame:
    """Exact row count and approximate quantiles of ``value`` per group.

    Each quantile is an observed value whose rank is within n / accuracy of
    the exact rank.
    """
    v = missing_as_null(value)
    agg = df.groupBy(by).agg(
        F.count(F.lit(1)).alias(count_name),
        F.percentile_approx(v, [float(p) for p in probs], accuracy).alias("_q"),
    )
    return agg.select(by, count_name, *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def frequent_keys(df: DataFrame, key: str, min_share: float = 0.01, estimate_name: str = "trips_estimate") -> DataFrame:
    """Keys holding at least ``min_share`` of the rows with a non-null key.

    Counts are aggregated per partition before the shuffle, so each task
    holds at most one counter per key it sees and spills beyond memory; a
    key with a third of all rows costs one counter per partition.  The
    counts are exact, hence within any estimate tolerance.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(estimate_name))
    total = F.sum(estimate_name).over(Window.partitionBy())
    return (
        counts.withColumn("_total", total)
        .where(F.col(estimate_name) >= F.lit(min_share) * F.col("_total"))
        .select(key, estimate_name)
    )
