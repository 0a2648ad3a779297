"""Calendar parts of a wall-clock timestamp.

Request times are ``timestamp_ntz``: wall-clock values without a zone.  Every
expression here stays zone-free, so the session time zone (and its daylight
saving jumps) never moves a trip to another hour or date.  ``date_trunc`` and
``date_format`` would go through the session zone, so they are avoided.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day names in weekday order, index 0 = Monday.
DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value: str | _dt.datetime | _dt.date) -> Column:
    """A ``timestamp_ntz`` literal; comparisons with it reach the Parquet scan."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def parse_timestamp(c: Column | str) -> Column:
    """Text or timestamp as a wall-clock ``timestamp_ntz``.

    Text is parsed in the ISO forms Spark accepts; under ANSI mode a value
    that is not a time fails the query instead of turning into null.
    """
    return F.to_timestamp_ntz(_col(c))


def hour_of_day(ts: Column | str) -> Column:
    """Hour 0-23 of the wall-clock time."""
    return F.hour(_col(ts))


def day_index(ts: Column | str) -> Column:
    """Weekday number with Monday = 0 and Sunday = 6."""
    return F.weekday(_col(ts))


def day_name(ts: Column | str) -> Column:
    """English day name, Monday to Sunday."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    ts = _col(ts)
    return F.when(ts.isNotNull(), F.element_at(names, F.weekday(ts) + 1))


def is_weekend(ts: Column | str) -> Column:
    """True on Saturday and Sunday; false otherwise, also for a missing time."""
    return F.coalesce(F.weekday(_col(ts)) >= 5, F.lit(False))


def calendar_date(ts: Column | str) -> Column:
    """The calendar date, dropping the time of day."""
    return _col(ts).cast("date")


def month_start(ts: Column | str) -> Column:
    """First day of the year-month of the time."""
    return F.trunc(_col(ts).cast("date"), "month")


def month_number(ts: Column | str) -> Column:
    """Month number 1-12, without the year."""
    return F.month(_col(ts))


def hour_start(ts: Column | str) -> Column:
    """The time truncated to its hour, kept as ``timestamp_ntz``."""
    c = _col(ts)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )
