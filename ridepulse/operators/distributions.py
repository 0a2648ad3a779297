"""Histograms, joint binned counts and kernel densities, as tables for charts.

Nothing is drawn: each chart becomes the table of numbers behind it.  Bin
edges follow numpy (see :mod:`ridepulse.functions.binning`).  Ranges come
from one aggregate row; values are then binned with literal edges and
counted with a grouped aggregate, and every bin is emitted, empty ones
included.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.functions import equal_width_bin, missing_as_null
from ridepulse.functions.binning import bin_edges
from ridepulse.operators.joins import small_side
from ridepulse.operators.writes import write_and_read
from ridepulse.sources.locations import run_folder


def _masked(value: Column, keep: Column | None) -> Column:
    v = missing_as_null(value)
    return F.when(keep, v) if keep is not None else v


def series_ranges(df: DataFrame, series: Mapping[str, tuple[Column, Column | None]]) -> dict[str, tuple[float, float]]:
    """[lo, hi] of each (filtered) series from one aggregate row.

    Only two numbers per series reach the driver.
    """
    return ranges_of(df.agg(*range_columns(series)).first().asDict(), series)


def range_columns(series: Mapping[str, tuple[Column, Column | None]]) -> list[Column]:
    """Least and greatest value of each series, as aggregates."""
    masked = [_masked(v, k) for v, k in series.values()]
    lows = [F.min(v).alias(f"lo{i}") for i, v in enumerate(masked)]
    return lows + [F.max(v).alias(f"hi{i}") for i, v in enumerate(masked)]


def ranges_of(row: Mapping[str, float | None], series: Iterable[str]) -> dict[str, tuple[float, float]]:
    """[lo, hi] of each series from the values of :func:`range_columns`.

    A constant series is widened by 0.5 each way and an empty one spans 0 to 1.
    """
    out = {}
    for i, name in enumerate(series):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        if lo is None:
            lo, hi = 0.0, 1.0
        elif lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        out[name] = (float(lo), float(hi))
    return out


def histogram(
    df: DataFrame,
    series: Mapping[str, tuple[Column, Column | None]],
    bins: int = 50,
    series_name: str = "series",
    ranges: Mapping[str, tuple[float, float]] | None = None,
) -> DataFrame:
    """Equal-width histograms of several (filtered) measures in two scans, or one if ``ranges`` are known.

    ``series`` maps a name to ``(value, keep)``.  Missing values are
    skipped.  The range is [min, max] of the values; a constant series is
    widened to value +- 0.5 and an empty one spans 0 to 1.  Output has
    ``bins`` rows per series: (series, bin, lo, hi, n).

    The first scan is one aggregate row of ranges; the second bins every
    series of a row with literal edges and counts (series, bin) pairs,
    aggregated per partition before the shuffle.
    """
    spark = df.sparkSession
    ranges = ranges or series_ranges(df, series)
    # materialize each masked value once; the bin expression reads it several times
    masked = df.select(*[_masked(v, k).alias(f"_v{i}") for i, (v, k) in enumerate(series.values())])
    entries = [
        F.struct(
            F.lit(name).alias("series"),
            equal_width_bin(F.col(f"_v{i}"), F.lit(ranges[name][0]), F.lit(ranges[name][1]), bins).alias("bin"),
        )
        for i, name in enumerate(series)
    ]
    counts = (
        masked.select(F.explode(F.array(*entries)).alias("e"))
        .where(F.col("e.bin").isNotNull())
        .groupBy(F.col("e.series").alias("series"), F.col("e.bin").alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = spark.createDataFrame(
        [(name, lo, hi, i) for name, (lo, hi) in ranges.items() for i in range(bins)],
        "series string, lo double, hi double, bin int",
    )
    lo_edge, hi_edge = bin_edges("lo", "hi", "bin", bins)
    # counts hold at most one row per series and bin, so they are broadcast
    return grid.join(F.broadcast(counts), ["series", "bin"], "left").select(
        F.col("series").alias(series_name),
        F.col("bin").cast("int").alias("bin"),
        lo_edge.alias("lo"),
        hi_edge.alias("hi"),
        F.coalesce("n", F.lit(0).cast("bigint")).alias("n"),
    )


PAIR_MEASURES = ("trip_miles", "trip_duration", "base_passenger_fare")


def pair_grid(
    df: DataFrame,
    by: str = "Zone",
    measures: Sequence[str] = PAIR_MEASURES,
    bins: int = 20,
) -> DataFrame:
    """Joint binned counts of each pair of measures per group (scatter panels).

    Every measure gets ``bins`` equal-width bins over its range across all
    rows; each row adds one count to each pair's (x_bin, y_bin) cell of its
    group.  Only non-empty cells are returned.  Rows with a null group are
    skipped.
    """
    ranges = series_ranges(df, {m: (F.col(m), None) for m in measures})
    binned = df.where(F.col(by).isNotNull()).select(
        by,
        *[
            equal_width_bin(missing_as_null(F.col(m)), F.lit(ranges[m][0]), F.lit(ranges[m][1]), bins).alias(m)
            for m in measures
        ],
    )
    pairs = [(x, y) for i, x in enumerate(measures) for y in measures[i + 1:]]
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(x).alias("x_name"), F.lit(y).alias("y_name"),
                    F.col(x).alias("x_bin"), F.col(y).alias("y_bin"),
                )
                for x, y in pairs
            ]
        )
    )
    return (
        binned.select(by, cells.alias("c"))
        .select(by, "c.*")
        .where(F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull())
        .groupBy(by, "x_name", "y_name", "x_bin", "y_bin")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


# weighted values whose kernels one task adds up at a time
PIECE_VALUES = 50_000


def _kernel_sums(points: int):
    """Each curve's kernel sums over the values of one task, which come curve by curve."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = np.arange(points)
        for batch in batches:
            curve = batch.column("curve").to_numpy()
            first = np.flatnonzero(np.concatenate([[True], curve[1:] != curve[:-1]])) if len(curve) else []
            u, d, w = (batch.column(c).to_numpy() for c in ("u", "d", "w"))
            sums = []
            for start, end in zip(first, [*first[1:], len(curve)]):
                total = np.zeros(points)
                for at in range(start, end, 2000):  # a matrix of values and points that fits the cache
                    part = slice(at, min(at + 2000, end))
                    total += w[part] @ np.exp(-0.5 * (u[part, None] + steps * d[part, None]) ** 2)
                sums.append(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(curve[first], pa.int64()), pa.array(sums, pa.list_(pa.float64()))], ["curve", "sums"]
            )

    return run


def zone_density(
    df: DataFrame,
    by: str = "Zone",
    measures: Sequence[str] = PAIR_MEASURES,
    points: int = 200,
    cut: float = 3.0,
) -> DataFrame:
    """Gaussian kernel density of each measure per group, scaled by group share.

    Per group and measure with n values and sample std s: bandwidth
    h = s * n^(-1/5) (Scott's rule), grid of ``points`` from min - cut*h to
    max + cut*h, and density(x) = sum_v phi((x - v) / h) / (N h), where N is
    the number of rows with a group.  Groups with n < 2 or s = 0 give no
    curve.

    Trips are first reduced to distinct (group, measure, value) with a weight,
    so a hot group costs its distinct values, not its rows.  These are dealt
    out in pieces of bounded size; each task adds up the kernels of its pieces
    as matrices, and the sums of a curve's pieces are added at the end.
    """
    keyed = df.where(F.col(by).isNotNull())
    entries = [F.struct(F.lit(m).alias("measure"), missing_as_null(F.col(m)).alias("v")) for m in measures]
    # every row counts towards N, also one without any measure
    entries.append(F.struct(F.lit(None).cast("string").alias("measure"), F.lit(0.0).alias("v")))
    values = keyed.select(by, F.explode(F.array(*entries)).alias("e")).select(by, "e.*").where("v IS NOT NULL")
    # stored, because every later step reads it: the trips are scanned once
    weights = write_and_read(values.groupBy(by, "measure", "v").agg(F.count(F.lit(1)).alias("w")), run_folder(df.sparkSession, "density_weights"))
    total = float(weights.where("measure IS NULL").agg(F.sum("w")).first()[0] or 0)
    weights = weights.where("measure IS NOT NULL")
    own = [by, "measure"]
    stats = weights.groupBy(*own).agg(
        F.sum("w").alias("n"), F.count("v").alias("distinct"), (F.sum(F.col("w") * F.col("v")) / F.sum("w")).alias("mean"),
        F.min("v").alias("low"), F.max("v").alias("high"),
    )
    # the variance from a second pass over the weighted values, for accuracy
    squares = weights.join(small_side(stats.select(*own, "mean")), own).groupBy(*own).agg(
        F.sum(F.col("w") * (F.col("v") - F.col("mean")) ** 2).alias("squares")
    )
    h = F.sqrt(F.col("squares") / (F.col("n") - 1)) * F.pow("n", F.lit(-0.2))
    curves = stats.join(squares, own).where("n >= 2 AND squares > 0").withColumn("h", h).withColumn("a", F.col("low") - cut * F.col("h"))
    curves = curves.select(
        *own, F.xxhash64(*own).alias("curve"), "h", "a", ((F.col("high") + cut * F.col("h") - F.col("a")) / (points - 1)).alias("step"),
        F.ceil(F.col("distinct") / PIECE_VALUES).alias("pieces"),
    )
    curves = write_and_read(curves, run_folder(df.sparkSession, "density_curves"))
    # u is the first grid point's distance from the value and d the step, both in bandwidths
    scaled = weights.join(small_side(curves), own).select(
        "curve", F.pmod(F.xxhash64("v"), "pieces").alias("piece"), F.col("w").cast("double").alias("w"),
        ((F.col("a") - F.col("v")) / F.col("h")).alias("u"), (F.col("step") / F.col("h")).alias("d"),
    )
    dealt = scaled.repartition("curve", "piece").sortWithinPartitions("curve").drop("piece")
    sums = dealt.mapInArrow(_kernel_sums(points), "curve long, sums array<double>")
    sums = sums.select("curve", F.posexplode("sums").alias("grid_index", "k")).groupBy("curve", "grid_index").agg(F.sum("k").alias("k"))
    return sums.join(small_side(curves), "curve").select(
        by,
        "measure",
        "grid_index",
        (F.col("a") + F.col("grid_index") * F.col("step")).alias("x"),
        (F.col("k") / (math.sqrt(2.0 * math.pi) * total * F.col("h"))).alias("density"),
    )
