"""Outlier rules for distance, duration and fare.

The rules are applied in order and a missing value (null or NaN) fails a
rule, as a comparison with a missing value is false.  There is no lower
limit on distance or duration and no date filter.  Each rule is written so
that Spark can push it to the Parquet scan: the duration rule on whole
minutes, ``floor(trip_time / 60) <= m``, is the same as
``trip_time < (m + 1) * 60`` for integer seconds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


REJECT_REASONS = ("distance", "duration", "fare")


@dataclass(frozen=True)
class CleaningRules:
    """Limits of the three rules; the defaults are the study's."""

    max_miles: float = 50.0  # keep trip_miles < max_miles
    max_minutes: int = 180  # keep whole minutes <= max_minutes
    min_fare: float = 0.0  # keep min_fare < base_passenger_fare
    max_fare: float = 150.0  # keep base_passenger_fare < max_fare

    # Plain comparisons, which Spark can hand to the Parquet reader.  A null makes them
    # null, which a filter drops; NaN is greater than any number, so an upper limit drops it.

    def distance_ok(self) -> Column:
        return F.col("trip_miles") < F.lit(self.max_miles)

    def duration_ok(self) -> Column:
        return F.col("trip_time") < F.lit((int(self.max_minutes) + 1) * 60)

    def fare_ok(self) -> Column:
        fare = F.col("base_passenger_fare")
        return (fare > F.lit(self.min_fare)) & (fare < F.lit(self.max_fare))

    def all_ok(self) -> Column:
        return self.distance_ok() & self.duration_ok() & self.fare_ok()

    def reject_reason(self) -> Column:
        """The first rule a row fails, or null when it passes all three."""
        return (
            F.when(~F.coalesce(self.distance_ok(), F.lit(False)), F.lit("distance"))
            .when(~F.coalesce(self.duration_ok(), F.lit(False)), F.lit("duration"))
            .when(~F.coalesce(self.fare_ok(), F.lit(False)), F.lit("fare"))
        )


DEFAULT_RULES = CleaningRules()


def after_distance(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows passing the distance rule."""
    return df.where(rules.distance_ok())


def after_duration(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows passing the distance and duration rules."""
    return df.where(rules.distance_ok() & rules.duration_ok())


def clean(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows passing all three rules; applying it twice changes nothing."""
    return df.where(rules.all_ok())


def rejects(df: DataFrame, rules: CleaningRules = DEFAULT_RULES, reason: str = "reject_reason") -> DataFrame:
    """Rows failing a rule, with the first rule failed."""
    return df.withColumn(reason, rules.reject_reason()).where(F.col(reason).isNotNull())
