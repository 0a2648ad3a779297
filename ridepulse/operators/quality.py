"""Data-quality checks: layout drift, repeated deliveries, unmatched and conflicting keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridepulse.functions import short_type_name
from ridepulse.operators.joins import small_side


def schema_drift(spark: SparkSession, old: T.StructType, new: T.StructType) -> DataFrame:
    """Compare two file layouts column by column (names compared exactly).

    status is 'same' (type and position agree), 'moved' (same type, other
    position), 'retyped' (other type), 'added' (only in ``new``) or
    'dropped' (only in ``old``).  Reads only the schemas, never the rows.
    """
    o = {f.name: (i + 1, short_type_name(f.dataType)) for i, f in enumerate(old.fields)}
    n = {f.name: (i + 1, short_type_name(f.dataType)) for i, f in enumerate(new.fields)}
    rows = []
    for name in list(o) + [c for c in n if c not in o]:
        op, ot = o.get(name, (None, None))
        np_, nt = n.get(name, (None, None))
        if op is None:
            status = "added"
        elif np_ is None:
            status = "dropped"
        elif ot != nt:
            status = "retyped"
        elif op != np_:
            status = "moved"
        else:
            status = "same"
        rows.append((name, ot, nt, op, np_, status))
    return spark.createDataFrame(
        rows,
        "column_name string, jan_type string, feb_type string, jan_position int, feb_position int, status string",
    )


def repeated_rows(frames: Mapping[str, DataFrame], label: str = "source_file") -> DataFrame:
    """Per file: rows, distinct rows, extra copies and records delivered more than once.

    Rows are equal when every column is equal; Spark's grouping treats null
    as equal to null and NaN as equal to NaN.  Each file is judged alone.
    """
    parts = []
    for name, df in frames.items():
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(
            copies.agg(
                F.sum("_copies").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.count_if(F.col("_copies") > 1).alias("repeated_records"),
            ).select(
                F.lit(name).alias(label),
                F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
                (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("extra_copies"),
                F.col("repeated_records").cast("bigint").alias("repeated_records"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def drop_repeats(df: DataFrame) -> DataFrame:
    """One row per distinct record; rows equal in every column are one."""
    return df.dropDuplicates()


def unmatched_keys(
    facts: DataFrame, dimension: DataFrame, key: str = "PULocationID", dim_key: str = "LocationID"
) -> DataFrame:
    """Fact key values with no dimension row (null matches null), with counts and shares.

    One scan of the facts: every row is flagged against the broadcast set
    of dimension keys, counts are aggregated per key and flag, and the
    share divides by all fact rows.
    """
    keys = small_side(dimension.select(F.col(dim_key).alias("_k")).distinct()).withColumn("_hit", F.lit(True))
    flagged = facts.select(key).join(keys, F.col(key).eqNullSafe(F.col("_k")), "left")
    counts = flagged.groupBy(key, F.col("_hit").isNotNull().alias("_matched")).agg(F.count(F.lit(1)).alias("trips"))
    total = F.sum("trips").over(Window.partitionBy())
    return (
        counts.withColumn("share", F.col("trips") / total)
        .where(~F.col("_matched"))
        .select(key, "trips", "share")
    )


def key_conflicts(dimension: DataFrame, key: str = "LocationID", label: str = "Zone") -> DataFrame:
    """Dimension keys (null included) listed more than once, with their labels sorted."""
    return (
        dimension.groupBy(key)
        .agg(F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_list(label)).alias("zones"))
        .where(F.col("copies") > 1)
    )
