"""Missing values, whole-minute durations and type names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_as_null(c: Column | str) -> Column:
    """NaN becomes null, so a float measure has one kind of missing value.

    Spark treats NaN as a number greater than every other (``NaN > 0`` is
    true and NaN poisons ``avg``, ``max`` and ``percentile``); the trip data
    uses NaN as a missing marker.
    """
    return F.nanvl(_col(c).cast("double"), F.lit(None).cast("double"))


def is_missing(c: Column | str, data_type: T.DataType | None = None) -> Column:
    """True where the value is null, or NaN for a float column."""
    c = _col(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def duration_minutes(seconds: Column | str) -> Column:
    """Whole minutes, rounded toward minus infinity (-1 s gives -1)."""
    return F.floor(_col(seconds) / F.lit(60))


def short_type_name(data_type: T.DataType) -> str:
    """Lower-case short type name as Spark SQL prints it (bigint, int, double ...)."""
    return data_type.simpleString()
