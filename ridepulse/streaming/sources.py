"""Trip and weather files read as streams from a landing folder.

Every monthly file is matched by its own name pattern and read with its own
schema (layouts drift between months), conformed to the common types and
unioned by column name, so the downstream query sees one stream of trips.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from ridepulse.sources.locations import is_directory
from ridepulse.sources.trips import TRIP_FILES, conform_trip_file


# a file counts as new however much older it is than the newest one seen
MAX_FILE_AGE = "36500d"


def file_reader(spark: SparkSession, schema: StructType) -> DataStreamReader:
    """A file stream reader that also takes files delivered late or re-sent with an old date."""
    return spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)


def file_stream(spark: SparkSession, folder: str, pattern: str, max_files_per_trigger: int | None = None,
                schema: StructType | None = None) -> DataFrame:
    """Parquet files in ``folder`` whose names match ``pattern``, as a stream.

    Without ``schema`` the layout is taken from the files already present,
    so a stream never infers types from a single micro-batch.
    """
    if schema is None:
        schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = file_reader(spark, schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Table ``name`` of ``folder`` as a stream, stored as one file or as a folder of files."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if is_directory(spark, path):
        schema = schema or spark.read.parquet(path).schema
        return file_reader(spark, schema).parquet(path)
    return file_stream(spark, folder, f"{name}.parquet", schema=schema)


def trip_stream(
    spark: SparkSession,
    folder: str,
    patterns: Mapping[str, str] | None = None,
    source_column: str | None = "source_file",
    schemas: Mapping[str, StructType] | None = None,
) -> DataFrame:
    """All trip files of the landing folder as one stream, columns matched by name.

    By default each monthly table is read from ``<folder>/<name>.parquet``,
    a single file or a folder of files.  ``patterns`` instead maps a name to
    a pattern of file names in ``folder``; ``schemas`` may give a file's
    layout before any of its files has landed.
    """
    schemas = schemas or {}
    combined = None
    for name in patterns or TRIP_FILES:
        if patterns:
            raw = file_stream(spark, folder, patterns[name], schema=schemas.get(name))
        else:
            raw = table_stream(spark, folder, name, schemas.get(name))
        s = conform_trip_file(raw, name)
        if source_column:
            s = s.withColumn(source_column, F.lit(name))
        combined = s if combined is None else combined.unionByName(s, allowMissingColumns=True)
    return combined


def weather_stream(spark: SparkSession, folder: str, name: str = "weather_hourly") -> DataFrame:
    """The weather fetches of the landing folder as a stream."""
    return table_stream(spark, folder, name)
