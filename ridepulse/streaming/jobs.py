"""Streaming jobs.  Each keeps its progress in a checkpoint folder, so a
stopped job restarted with the same folders resumes where it stopped:
files already committed are not read again and results are not doubled.

Sinks:

* append-only tables use Spark's Parquet file sink, whose commit log makes
  every micro-batch land exactly once;
* running aggregates keep their totals in Spark's state store and merge those
  that a micro-batch changed into the result table (update output mode), which
  is idempotent when a batch is replayed after a failure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ridepulse.operators.joins import small_side
from ridepulse.operators.weather import update_weather_table
from ridepulse.operators.writes import merge_partitions


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def append_to_table(stream: DataFrame, table: str, checkpoint: str, partition_by: Sequence[str] = (),
                    available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet table, exactly once per micro-batch."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(table)


def update_counts(counts: DataFrame, partition: Column, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` equal to running counts, whose last column is the count.

    Each batch brings the changed counts only, and rewrites only the values of ``partition``
    that they belong to.  Counts never fall, so of an old and a new one the greater stays, and
    a batch replayed after a failure changes nothing.
    """
    *keys, count = counts.columns

    def newest(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys, "part").agg(F.max(count).alias(count)).select(*keys, count, "part")

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn("part", partition).persist()  # read twice
        merge_partitions(changed, table, "part", newest)
        changed.unpersist()

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def merge_weather_batches(fetches: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge each batch of weather fetches into the current table; merging one again changes nothing."""
    writer = fetches.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, batch_id: update_weather_table(batch, table))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def hourly_zone_counts(trips: DataFrame, watermark: str | None = None) -> DataFrame:
    """Running trips per pickup zone and one-hour request-time window.

    Without a watermark no row is ever too late: the state keeps one counter
    per zone and hour seen, which grows with the calendar span, not with the
    number of trips.  Pass a watermark (e.g. "30 days") to bound it.
    """
    s = trips.where(F.col("PULocationID").isNotNull() & F.col("request_datetime").isNotNull())
    if watermark:
        s = s.withWatermark("request_datetime", watermark)
    return (
        s.groupBy("PULocationID", F.window("request_datetime", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .select("PULocationID", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "trips")
    )


def borough_totals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Running trips per pickup borough: each trip joined to the static lookup."""
    lookup = small_side(zones.select("LocationID", "Borough")).alias("z")
    joined = trips.select("PULocationID").alias("t").join(
        lookup, F.col("t.PULocationID").eqNullSafe(F.col("z.LocationID")), "left"
    )
    return joined.where(F.col("Borough").isNotNull()).groupBy("Borough").agg(F.count(F.lit(1)).alias("trips"))


def record_key(df: DataFrame, columns: Sequence[str] | None = None) -> F.Column:
    """A SHA-256 digest of the whole record, equal exactly when the records are.

    Doubles are canonicalized first (-0.0 as 0.0; every NaN prints alike) so
    the key agrees with Spark's batch grouping.  De-duplication state then
    holds 32 bytes per distinct record instead of the record itself.
    """
    columns = list(columns or df.columns)
    fields = []
    for f in df.schema.fields:
        if f.name not in columns:
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c.cast("double"))
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = c.cast("string")  # JSON would keep milliseconds only
        fields.append(c.alias(f.name))
    payload = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return F.unhex(F.sha2(payload, 256))


def drop_repeated_records(stream: DataFrame, key_name: str = "_record") -> DataFrame:
    """Drop every record equal in all columns to one seen before, however late."""
    return stream.withColumn(key_name, record_key(stream)).dropDuplicates([key_name]).drop(key_name)
