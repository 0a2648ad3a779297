"""Column expressions shared by the operators: calendar parts, missing values, binning."""

from ridepulse.functions.calendar import (
    DAY_NAMES,
    calendar_date,
    day_index,
    day_name,
    hour_of_day,
    hour_start,
    is_weekend,
    month_number,
    month_start,
    ntz,
    parse_timestamp,
)
from ridepulse.functions.values import duration_minutes, is_missing, missing_as_null, short_type_name
from ridepulse.functions.binning import equal_width_bin

__all__ = [
    "DAY_NAMES",
    "calendar_date",
    "day_index",
    "day_name",
    "duration_minutes",
    "equal_width_bin",
    "hour_of_day",
    "hour_start",
    "is_missing",
    "is_weekend",
    "missing_as_null",
    "month_number",
    "month_start",
    "ntz",
    "parse_timestamp",
    "short_type_name",
]
