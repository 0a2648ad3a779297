"""Summary statistics, exact quantiles, column profiles and previews.

Quantiles are exact and linearly interpolated at position p(n - 1) of the
ascending values, as numpy and pandas compute them (Spark's ``summary()``
picks observed values instead).  ``percentile`` keeps one counter per
distinct value, merged from partial per-partition maps, so its memory
follows the number of distinct values, not rows; measures recorded to a
fixed precision (cents, miles to three decimals, whole minutes) stay small
however many trips there are.  ``approx_quantiles`` is the bounded-memory
alternative for continuous data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridepulse.functions import missing_as_null, short_type_name

TAIL_PROBS = (0.95, 0.99, 0.999)
QUARTILES = (0.25, 0.5, 0.75)


def summary(df: DataFrame, value: str, by: Sequence[str] = (), count_name: str = "days") -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of ``value`` per group.

    The standard deviation divides by n - 1 and is null for a single value.
    """
    v = missing_as_null(F.col(value))
    q = F.percentile(v, list(QUARTILES))
    aggs = [
        F.count(v).alias(count_name),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        q.alias("_q"),
        F.max(v).alias("max"),
    ]
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return grouped.select(
        *by,
        count_name,
        "mean",
        "std",
        "min",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75"))],
        "max",
    )


def group_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float], rows_name: str, weight: str = "1"
) -> DataFrame:
    """Exact quantiles of ``value`` per group, one column per entry of ``probs``, and the group's rows.

    Linear interpolation at position p(n - 1).  Equal values are counted first and ranked by a
    running sum over the sorted rest, which spills to disk, so a group of any size fits a task.
    Rows without a value must be left out before.  A row stands for ``weight`` equal ones.
    """
    group = Window.partitionBy(*keys)
    ranked = (
        df.groupBy(*keys, value)
        .agg(F.sum(F.expr(weight)).cast("bigint").alias("_c"))
        .withColumn("_upto", F.sum("_c").over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_n", F.sum("_c").over(group))
    )

    def quantile(p: float) -> Column:
        at = F.lit(float(p)) * (F.col("_n") - 1)
        low, high = (F.min(F.when(F.col("_upto") > rank, F.col(value))) for rank in (F.floor(at), F.ceil(at)))
        return low + F.max(at - F.floor(at)) * (high - low)

    return ranked.groupBy(*keys).agg(F.max("_n").alias(rows_name), *[quantile(p).alias(name) for name, p in probs.items()])


def exact_quantiles(
    df: DataFrame,
    series: Mapping[tuple[str, ...], tuple[Column, Column | None]],
    label_names: Sequence[str],
    probs: Sequence[float] = TAIL_PROBS,
    rows_name: str | None = None,
) -> DataFrame:
    """Exact quantiles of several (filtered) measures in one scan.

    ``series`` maps a label tuple to ``(value, keep)``: the measure and the
    condition selecting its rows (``None`` for all rows).  Missing values
    are skipped; a series without values gives null quantiles.  With
    ``rows_name`` each output row also carries the number of rows the
    series' condition keeps.

    The scan first counts rows per (series, value) with an ordinary
    distributed aggregate, then takes weighted percentiles over those
    counts.  The final merge for a series therefore sees each distinct
    value once, instead of one partial map per input task.
    """
    labels = list(series.keys())
    entries = []
    for i, (value, keep) in enumerate(series.values()):
        entries.append(
            F.struct(
                F.lit(i).alias("s"),
                (keep if keep is not None else F.lit(True)).alias("keep"),
                missing_as_null(value).alias("v"),
            )
        )
    long = df.select(F.explode(F.array(*entries)).alias("e")).where(F.col("e.keep")).select("e.s", "e.v")
    counts = long.groupBy("s", "v").agg(F.count(F.lit(1)).alias("c"))
    per_series = counts.groupBy("s").agg(
        F.sum("c").alias("rows"),
        F.percentile(F.col("v"), [float(p) for p in probs], F.col("c")).alias("q"),
    )
    spark = df.sparkSession
    label_rows = spark.createDataFrame(
        [(i, *label) for i, label in enumerate(labels)],
        ", ".join(["s int"] + [f"{n} string" for n in label_names]),
    )
    # one row per series and probability: the labels are generated, not joined
    prob_entries = [F.struct(F.lit(j).alias("j"), F.lit(float(p)).alias("p")) for j, p in enumerate(probs)]
    grid = label_rows.select("s", *label_names, F.explode(F.array(*prob_entries)).alias("jp"))
    joined = grid.join(per_series, "s", "left")
    cols = [F.col(n) for n in label_names] + [F.col("jp.p").alias("p")]
    if rows_name:
        cols.append(F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias(rows_name))
    cols.append(F.element_at(F.col("q"), F.col("jp.j") + 1).cast("double").alias("value"))
    return joined.select(*cols)


def approx_quantiles(
    df: DataFrame,
    series: Mapping[tuple[str, ...], Column],
    label_names: Sequence[str],
    probs: Sequence[float] = TAIL_PROBS,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles in one bounded-memory pass (Greenwald-Khanna sketches).

    Each value returned is an observed value whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    aggs = [
        F.percentile_approx(missing_as_null(v), [float(p) for p in probs], accuracy).alias(f"_q{i}")
        for i, v in enumerate(series.values())
    ]
    agg = df.agg(*aggs)
    entries = []
    for i, label in enumerate(series.keys()):
        for j, p in enumerate(probs):
            fields = [F.lit(x).alias(n) for x, n in zip(label, label_names)]
            fields += [F.lit(float(p)).alias("p"), F.col(f"_q{i}")[j].cast("double").alias("value")]
            entries.append(F.struct(*fields))
    return agg.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def column_profile(df: DataFrame) -> DataFrame:
    """Type and missing count (null, or NaN for floats) of every column, in one scan."""
    fields = df.schema.fields
    counts = df.agg(
        *[
            F.count_if(
                F.col(f.name).isNull() | F.isnan(F.col(f.name))
                if isinstance(f.dataType, (T.DoubleType, T.FloatType))
                else F.col(f.name).isNull()
            ).alias(f"_c{i}")
            for i, f in enumerate(fields)
        ]
    )
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(short_type_name(f.dataType)).alias("data_type"),
            F.col(f"_c{i}").cast("bigint").alias("null_count"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5, position: str = "position") -> DataFrame:
    """The first ``n`` rows in a repeatable order, numbered from 1.

    Spark keeps only the best ``n`` rows of each partition and merges those,
    so this never sorts the whole table.
    """
    order = [F.asc_nulls_last(c) for c in order_by]
    top = df.orderBy(*order).limit(n)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)))
