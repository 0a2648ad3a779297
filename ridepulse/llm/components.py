"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.store import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links(a, b)``.

    Alternates two steps until nothing changes: every node passes the smallest
    node it knows to its larger neighbours, then to its smaller ones.  Paths
    halve on the way, so the number of rounds grows with the logarithm of the
    longest path.  Returns ``node`` and ``component``; nodes without a link to
    another node are absent.
    """
    stars = stored(_directed(links), "links")
    seen = None
    while True:
        found = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == seen or not found[0]:
            break
        seen = found
        stars = stored(_small_star(_large_star(stars)), "links")
    roots = stars.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _directed(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node ``a`` to its smaller node ``b``."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return _directed(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    passed = links.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _directed(passed.union(least.select("a", F.col("low").alias("b"))))
