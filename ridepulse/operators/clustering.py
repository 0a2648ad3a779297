"""Zones grouped by the shape of their weekly demand with k-means.

Each zone becomes a 168-cell vector of its trips per weekday-hour divided by
its total, built with a grouped aggregate.  Spark ML's k-means gives the
starting centroids; Lloyd steps then continue until the assignment no
longer changes, so the result is an exact fixed point: every zone sits in
the cluster of its nearest centroid and every centroid is the mean of its
members.  Only the k centroids (k x 168 numbers) travel to the driver
between steps.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions import day_index, hour_of_day
from ridepulse.operators.demand import in_period

CELLS = 168


def weekly_shape_vectors(trips: DataFrame, start: _dt.datetime, end: _dt.datetime, key: str = "PULocationID") -> DataFrame:
    """One row per zone: ``shape`` = 168 shares of its trips per weekday-hour cell."""
    t = F.col("request_datetime")
    cells = (
        trips.where(in_period(t, start, end) & F.col(key).isNotNull())
        .groupBy(key, (day_index(t) * 24 + hour_of_day(t)).alias("cell"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_zone = cells.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("cell", "n"))).alias("m"), F.sum("n").alias("total")
    )
    return per_zone.select(
        key,
        F.transform(
            F.sequence(F.lit(0), F.lit(CELLS - 1)),
            lambda i: F.coalesce(F.element_at("m", i), F.lit(0)).cast("double") / F.col("total"),
        ).alias("shape"),
    )


def _sq_distance(vec: F.Column, centroid: list[float]) -> F.Column:
    c = F.array(*[F.lit(float(v)) for v in centroid])
    return F.aggregate(
        F.zip_with(vec, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v
    )


def _assign(vectors: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Nearest centroid per row, ties to the lower index."""
    d = F.array(*[F.struct(_sq_distance(F.col("shape"), c).alias("d"), F.lit(i).alias("i")) for i, c in enumerate(centroids)])
    best = F.array_min(d)
    return vectors.withColumn("_best", best).select("*", F.col("_best.i").alias("cluster"), F.col("_best.d").alias("_d2")).drop("_best")


def _means(assigned: DataFrame, k: int) -> dict[int, list[float]]:
    rows = (
        assigned.select("cluster", F.posexplode("shape").alias("cell", "v"))
        .groupBy("cluster", "cell")
        .agg(F.avg("v").alias("v"))
        .collect()
    )
    out: dict[int, list[float]] = {}
    for r in rows:
        out.setdefault(r["cluster"], [0.0] * CELLS)[r["cell"]] = r["v"]
    return out


def kmeans_fixed_point(vectors: DataFrame, k: int = 4, key: str = "PULocationID", seed: int = 7,
                       max_steps: int = 200) -> DataFrame:
    """Cluster the shape vectors; returns (key, cluster, distance).

    Clusters are renumbered by their smallest key, ascending.  An emptied
    cluster is re-seeded with the zone farthest from its centroid.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    from ridepulse.sources.locations import shared_folder

    shared_folder(vectors.sparkSession)
    # the vectors are reused by every step: cut the lineage back to the trips once
    vectors = vectors.checkpoint(eager=True)
    n = vectors.count()
    k = min(k, n)
    if k == 0:
        return vectors.select(key, F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance")).limit(0)
    ml = KMeans(k=k, seed=seed, featuresCol="features", maxIter=10)
    model = ml.fit(vectors.select(array_to_vector("shape").alias("features")))
    centroids = [list(map(float, c)) for c in model.clusterCenters()]
    previous = None
    for _ in range(max_steps):
        assigned = _assign(vectors, centroids)
        means = _means(assigned, k)
        for i in range(k):
            if i not in means:
                far = assigned.orderBy(F.desc("_d2"), key).select("shape").first()["shape"]
                means[i] = list(far)
        new = [means[i] for i in range(k)]
        if previous is not None and max(abs(a - b) for p_, q_ in zip(new, previous) for a, b in zip(p_, q_)) < 1e-12:
            break
        previous, centroids = new, new
    else:
        raise RuntimeError(f"k-means still moved after {max_steps} steps; allow more with max_steps")
    assigned = _assign(vectors, centroids)
    firsts = assigned.groupBy("cluster").agg(F.min(key).alias("_first"))
    order = sorted((r["_first"], r["cluster"]) for r in firsts.collect())
    relabel = F.create_map(*[x for new_i, (_, old) in enumerate(order) for x in (F.lit(old), F.lit(new_i))])
    return assigned.select(key, relabel[F.col("cluster")].cast("int").alias("cluster"), F.sqrt("_d2").alias("distance"))
