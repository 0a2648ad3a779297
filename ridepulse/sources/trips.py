"""Monthly trip files.

Each month arrives as its own Parquet file and the layout drifts between
months: columns move, integer widths change and new columns appear.  Files
are therefore checked against the columns every job needs, widened to one
set of types and combined by column name, never by position.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridepulse.functions.calendar import parse_timestamp

# The two monthly files of the study period, in month order.
TRIP_FILES = ("trips_jan", "trips_feb")

# Columns every trip job relies on, with the type they are read as.
REQUIRED_TRIP_COLUMNS: dict[str, T.DataType] = {
    "request_datetime": T.TimestampNTZType(),
    "PULocationID": T.LongType(),
    "trip_miles": T.DoubleType(),
    "trip_time": T.LongType(),
    "base_passenger_fare": T.DoubleType(),
}

# Source types that widen without loss to each required type.
_WIDENS_TO: dict[type, tuple[type, ...]] = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.DoubleType: (T.DoubleType, T.FloatType, T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.TimestampNTZType: (T.TimestampNTZType,),
}


class TripSchemaError(ValueError):
    """A trip file lacks a required column or holds it in a type that cannot widen."""


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<name>.parquet`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def check_trip_schema(schema: T.StructType, file_name: str = "trip file") -> None:
    """Raise :class:`TripSchemaError` unless every required column can be read."""
    fields = {f.name: f.dataType for f in schema.fields}
    problems = []
    for name, target in REQUIRED_TRIP_COLUMNS.items():
        if name not in fields:
            problems.append(f"missing column {name}")
        elif not isinstance(fields[name], _WIDENS_TO[type(target)]):
            problems.append(
                f"column {name} is {fields[name].simpleString()}, cannot widen to {target.simpleString()}"
            )
    if problems:
        raise TripSchemaError(f"{file_name}: " + "; ".join(problems))


def parse_request_times(df: DataFrame) -> DataFrame:
    """The file with request times read from text; text that is no time fails the job."""
    return df.withColumn("request_datetime", parse_timestamp(F.col("request_datetime")))


def conform_trip_file(df: DataFrame, file_name: str = "trip file") -> DataFrame:
    """Check a trip file and cast its required columns to their common types.

    Other columns pass through unchanged and in place.  Request times delivered
    as text are refused; :func:`parse_request_times` turns them into times first.
    """
    check_trip_schema(df.schema, file_name)
    return df.select(
        *[
            F.col(f.name).cast(REQUIRED_TRIP_COLUMNS[f.name]).alias(f.name)
            if f.name in REQUIRED_TRIP_COLUMNS and f.dataType != REQUIRED_TRIP_COLUMNS[f.name]
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_trip_file(spark: SparkSession, path: str, file_name: str | None = None) -> DataFrame:
    """Read one monthly trip file, checked and conformed."""
    return conform_trip_file(spark.read.parquet(path), file_name or path)


def union_trip_files(frames: Mapping[str, DataFrame], source_column: str | None = None) -> DataFrame:
    """Union-all of conformed trip files by column name.

    Repeated rows are kept.  A column missing from a file is null in its rows;
    numeric columns that differ in width are widened by Spark's union rules.
    With ``source_column`` each row also carries the name of its file.
    """
    parts = []
    for name, df in frames.items():
        if source_column is not None:
            df = df.withColumn(source_column, F.lit(name))
        parts.append(df)
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part, allowMissingColumns=True)
    return combined


def read_trips(
    spark: SparkSession,
    base_dir: str,
    files: tuple[str, ...] = TRIP_FILES,
    source_column: str | None = None,
) -> DataFrame:
    """All rows of the monthly trip files under ``base_dir``, combined by name."""
    frames = {name: read_trip_file(spark, table_path(base_dir, name), name) for name in files}
    return union_trip_files(frames, source_column)
