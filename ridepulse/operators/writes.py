"""Writing result tables so that a rerun replaces rather than duplicates.

Tables are Parquet folders.  There are three ways to replace rows:

* :func:`write_table` with partitions replaces exactly the partitions it produces;
* :func:`merge_partitions` merges new rows into the partitions they belong to;
* :func:`replace_table` writes all rows to a fresh folder and then points a view to it, so
  readers see the old rows until the new ones are complete.

Rows are rebalanced by partition before a partitioned write: without that, every task would
write a small file into every partition.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.sources.locations import is_directory


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), replace: bool = False) -> None:
    """Write ``df`` to ``path``.

    With partitions, a rerun replaces only the partitions it writes, or with ``replace``
    all of them.  Without, the folder must not exist yet unless ``replace`` is set.
    """
    if partition_by:
        writer = df.hint("rebalance", *map(F.col, partition_by)).write.partitionBy(*partition_by)
        writer = writer.option("partitionOverwriteMode", "static" if replace else "dynamic").mode("overwrite")
    else:
        writer = df.write.mode("overwrite" if replace else "errorifexists")
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """Read a table written by :func:`write_table`, with the schema of ``like`` when given."""
    reader = spark.read
    if like is not None:
        reader = reader.schema(like.schema)
    df = reader.parquet(path)
    return df.select(*like.columns) if like is not None else df


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once, so that steps that read it several times don't compute it again."""
    write_table(df, path)
    return read_table(df.sparkSession, path, df)


def merge_partitions(rows: DataFrame, path: str, partition: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Merge ``rows`` into a table partitioned by one column.

    ``merge`` gets the new rows and the stored ones of the same partitions and returns what
    stays.  Other partitions are neither read nor written.  If ``merge`` doesn't mind getting
    a row twice, merging the same rows again changes nothing.  A table has one writer at a time.
    """
    spark = rows.sparkSession
    touched = [row[0] for row in rows.select(partition).distinct().collect()]
    if is_directory(spark, path):
        if not touched:
            return
        stored = read_table(spark, path, rows)
        inside = F.col(partition).isin([value for value in touched if value is not None])
        rows = rows.union(stored.where(inside | F.col(partition).isNull() if None in touched else inside))
    write_table(merge(rows), path, [partition])


def replace_table(df: DataFrame, name: str, folder: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Make ``df`` the rows of the view ``name``, stored in a new folder under ``folder``.

    A write that stops half-way changes nothing.  Earlier folders stay until their owner
    deletes them, so readers that began before still finish.
    """
    path = f"{folder}/{uuid.uuid4().hex}"
    write_table(df, path, partition_by)
    # partition values are text in folder names, so their types are stated
    columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in df.schema.fields)
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT {columns} FROM parquet.`{path}`")
    return df.sparkSession.table(f"`{name}`")
