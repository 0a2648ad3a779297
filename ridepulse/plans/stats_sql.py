"""Plain SQL statements of the summary, quantile, profile and preview jobs (DuckDB)."""

from ridepulse.plans.demand_sql import TRIPS_CTE, ZONES_CTE

# Daily counts of every date that occurs, with the month number of the date.
_DAILY_CTE = f"""{TRIPS_CTE},
daily AS (
    SELECT CAST(month(request_datetime) AS INTEGER) AS month, CAST(request_datetime AS DATE) AS date, COUNT(*) AS trips
    FROM trips WHERE request_datetime IS NOT NULL GROUP BY 1, 2
)"""

_SUMMARY = """COUNT(*)::BIGINT AS days, AVG(trips) AS mean, STDDEV_SAMP(trips) AS std, MIN(trips)::DOUBLE AS min,
       quantile_cont(trips, 0.25)::DOUBLE AS p25, quantile_cont(trips, 0.5)::DOUBLE AS p50,
       quantile_cont(trips, 0.75)::DOUBLE AS p75, MAX(trips)::DOUBLE AS max"""

DAILY_DEMAND_SUMMARY_SQL = f"""WITH {_DAILY_CTE}
SELECT {_SUMMARY} FROM daily"""

DAILY_DEMAND_SUMMARY_BY_MONTH_SQL = f"""WITH {_DAILY_CTE}
SELECT month, {_SUMMARY} FROM daily WHERE month IN (1, 2) GROUP BY month"""

DAILY_SUMMARY_RUN_SQL = f"""WITH {_DAILY_CTE}
SELECT 'all' AS scope, {_SUMMARY} FROM daily
UNION ALL
SELECT CAST(month AS VARCHAR), {_SUMMARY} FROM daily WHERE month IN (1, 2) GROUP BY month"""

# Raw measures with NaN read as missing, and the cleaning stage flags.
_MEASURES_CTE = f"""{TRIPS_CTE},
m AS (
    SELECT trip_miles, CAST(floor(trip_time / 60) AS BIGINT) AS trip_duration, base_passenger_fare
    FROM trips
),
s AS (
    SELECT *, COALESCE(trip_miles < 50 AND NOT (CAST(trip_miles AS VARCHAR) ILIKE '%nan'), FALSE) AS dist,
           COALESCE(trip_miles < 50 AND NOT (CAST(trip_miles AS VARCHAR) ILIKE '%nan'), FALSE) AND COALESCE(trip_duration <= 180, FALSE) AS both_cuts
    FROM m
)"""

_PROBS = (0.95, 0.99, 0.999)


def _quantile_rows(stage: str | None, measure: str, keep: str, with_rows: bool) -> str:
    parts = []
    for p in _PROBS:
        label = f"'{stage}' AS stage, " if stage is not None else ""
        rows = f"COUNT(*) FILTER (WHERE {keep})::BIGINT AS rows, " if with_rows else ""
        parts.append(
            f"SELECT {label}'{measure}' AS measure, {p} AS p, {rows}"
            f"quantile_cont({measure}, {p}) FILTER (WHERE {keep} AND NOT (CAST({measure}::DOUBLE AS VARCHAR) ILIKE '%nan'))::DOUBLE AS value FROM s"
        )
    return "\nUNION ALL\n".join(parts)


TAIL_QUANTILES_SQL = f"""WITH {_MEASURES_CTE}
{_quantile_rows(None, 'trip_miles', 'TRUE', False)}
UNION ALL
{_quantile_rows(None, 'trip_duration', 'TRUE', False)}"""

STAGED_QUANTILES_SQL = f"""WITH {_MEASURES_CTE}
{_quantile_rows('distance', 'trip_duration', 'dist', False)}
UNION ALL
{_quantile_rows('distance_duration', 'trip_duration', 'both_cuts', False)}
UNION ALL
{_quantile_rows('distance_duration', 'base_passenger_fare', 'both_cuts', False)}"""

CLEANING_STAGE_REPORT_SQL = f"""WITH {_MEASURES_CTE}
{_quantile_rows('raw', 'trip_miles', 'TRUE', True)}
UNION ALL
{_quantile_rows('raw', 'trip_duration', 'TRUE', True)}
UNION ALL
{_quantile_rows('distance', 'trip_duration', 'dist', True)}
UNION ALL
{_quantile_rows('distance_duration', 'trip_duration', 'both_cuts', True)}
UNION ALL
{_quantile_rows('distance_duration', 'base_passenger_fare', 'both_cuts', True)}"""

TRIP_PREVIEW_SQL = f"""WITH {TRIPS_CTE}
SELECT CAST(row_number() OVER (ORDER BY request_datetime NULLS LAST, pickup_datetime NULLS LAST,
           dropoff_datetime NULLS LAST, PULocationID NULLS LAST, DOLocationID NULLS LAST, trip_miles NULLS LAST,
           trip_time NULLS LAST, base_passenger_fare NULLS LAST) AS INTEGER) AS position,
       request_datetime, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, trip_miles,
       CAST(trip_time AS BIGINT) AS trip_time, base_passenger_fare
FROM trips
ORDER BY position LIMIT 5"""

CLEAN_TRIP_PROFILE_BY_BOROUGH_SQL = f"""WITH {TRIPS_CTE}, {ZONES_CTE},
cleaned AS (
    SELECT Borough, trip_miles, CAST(floor(trip_time / 60) AS BIGINT) AS trip_duration, base_passenger_fare
    FROM joined
    WHERE trip_miles < 50 AND NOT (CAST(trip_miles AS VARCHAR) ILIKE '%nan') AND trip_time < 10860
      AND base_passenger_fare > 0 AND base_passenger_fare < 150 AND NOT (CAST(base_passenger_fare AS VARCHAR) ILIKE '%nan')
      AND Borough IS NOT NULL
)
SELECT Borough, COUNT(*)::BIGINT AS trips, AVG(trip_miles) AS mean_miles, AVG(trip_duration) AS mean_duration,
       AVG(base_passenger_fare) AS mean_fare, quantile_cont(base_passenger_fare, 0.5) AS median_fare,
       CASE WHEN SUM(trip_miles) <> 0 THEN SUM(base_passenger_fare) / SUM(trip_miles) END AS fare_per_mile
FROM cleaned GROUP BY Borough"""

# Trip columns in the combined layout, then the derived calendar columns.
_PROFILE_COLUMNS = (
    "hvfhs_license_num", "dispatching_base_num", "originating_base_num", "request_datetime",
    "on_scene_datetime", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID",
    "trip_miles", "trip_time", "base_passenger_fare", "tolls", "bcf", "sales_tax",
    "congestion_surcharge", "airport_fee", "tips", "driver_pay", "shared_request_flag",
    "shared_match_flag", "access_a_ride_flag", "wav_request_flag", "wav_match_flag",
    "cbd_congestion_fee", "hour", "day_of_week", "weekend", "date",
)

_TYPE_NAMES = """CASE typeof({c}) WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
    WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
    WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' END"""


def _profile_row(c: str) -> str:
    missing = f"{c} IS NULL OR (typeof({c}) = 'DOUBLE' AND (CAST(TRY_CAST({c} AS DOUBLE) AS VARCHAR) ILIKE '%nan'))"
    return (
        f"SELECT '{c}' AS column_name, ANY_VALUE({_TYPE_NAMES.format(c=c)}) AS data_type, "
        f"(COUNT(*) FILTER (WHERE {missing}))::BIGINT AS null_count FROM p"
    )


COLUMN_PROFILE_SQL = f"""WITH {TRIPS_CTE},
p AS (
    SELECT *, CAST(hour(request_datetime) AS INTEGER) AS hour,
           CASE isodow(request_datetime) WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday'
               WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday' WHEN 7 THEN 'Sunday' END AS day_of_week,
           COALESCE(isodow(request_datetime) IN (6, 7), FALSE) AS weekend,
           CAST(request_datetime AS DATE) AS date
    FROM trips
)
""" + "\nUNION ALL\n".join(_profile_row(c) for c in _PROFILE_COLUMNS)
