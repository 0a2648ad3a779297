"""Readers for the trip files, the zone lookup and the weather feed."""

from ridepulse.sources.lookup import MISSING_TOKENS, null_missing_tokens, read_zone_lookup
from ridepulse.sources.locations import run_folder, shared_folder
from ridepulse.sources.trips import (
    REQUIRED_TRIP_COLUMNS,
    TRIP_FILES,
    TripSchemaError,
    check_trip_schema,
    conform_trip_file,
    read_trip_file,
    read_trips,
    table_path,
    union_trip_files,
)
from ridepulse.sources.weather import read_weather

__all__ = [
    "MISSING_TOKENS",
    "REQUIRED_TRIP_COLUMNS",
    "TRIP_FILES",
    "TripSchemaError",
    "check_trip_schema",
    "conform_trip_file",
    "null_missing_tokens",
    "read_trip_file",
    "read_trips",
    "read_weather",
    "read_zone_lookup",
    "run_folder",
    "shared_folder",
    "table_path",
    "union_trip_files",
]
