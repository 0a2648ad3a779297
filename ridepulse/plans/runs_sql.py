"""Plain SQL statements of the runs and streams whose results SQL can state (DuckDB)."""

from ridepulse.plans.demand_sql import TRIPS_CTE, ZONES_CTE

_ENRICHED = f"""{TRIPS_CTE}, {ZONES_CTE},
enriched AS (
    SELECT request_datetime, PULocationID, trip_miles, CAST(trip_time AS BIGINT) AS trip_time, base_passenger_fare,
           CAST(hour(request_datetime) AS INTEGER) AS hour, CAST(isodow(request_datetime) - 1 AS INTEGER) AS day_index,
           CASE isodow(request_datetime) WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday'
               WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday' WHEN 7 THEN 'Sunday' END AS day_of_week,
           COALESCE(isodow(request_datetime) IN (6, 7), FALSE) AS weekend, CAST(request_datetime AS DATE) AS date,
           CAST(month(request_datetime) AS INTEGER) AS month, CAST(floor(trip_time / 60) AS BIGINT) AS trip_duration,
           LocationID, Borough, Zone, service_zone
    FROM joined
)"""

TRIP_ENRICHMENT_SQL = f"""WITH {_ENRICHED}
SELECT * FROM enriched"""

OUTLIER_CLEANING_RUN_SQL = f"""WITH {_ENRICHED}
SELECT * FROM enriched
WHERE trip_miles < 50 AND NOT (CAST(trip_miles AS VARCHAR) ILIKE '%nan') AND trip_duration <= 180
  AND base_passenger_fare > 0 AND base_passenger_fare < 150 AND NOT (CAST(base_passenger_fare AS VARCHAR) ILIKE '%nan')"""

DASHBOARD_DEMAND_CUBE_SQL = f"""WITH cleaned AS (
    SELECT *, CAST(date_trunc('month', date) AS DATE) AS month_start FROM ({OUTLIER_CLEANING_RUN_SQL})
)
SELECT month_start, weekend, hour, Borough, COUNT(*) AS trips, quantile_cont(trip_miles, 0.5) AS median_miles,
       quantile_cont(trip_duration::DOUBLE, 0.5) AS median_minutes, quantile_cont(base_passenger_fare, 0.5) AS median_fare
FROM cleaned GROUP BY CUBE (month_start, weekend, hour, Borough)
HAVING (GROUPING(month_start) = 1 OR month_start IS NOT NULL) AND (GROUPING(hour) = 1 OR hour IS NOT NULL)
   AND (GROUPING(Borough) = 1 OR Borough IS NOT NULL)"""

SELECT_FEATURES_SQL = f"""SELECT day_of_week, trip_miles, trip_duration, base_passenger_fare, Zone
FROM ({OUTLIER_CLEANING_RUN_SQL})"""

DEMAND_PROFILE_RUN_SQL = f"""WITH {TRIPS_CTE}, {ZONES_CTE},
t AS (SELECT * FROM trips WHERE request_datetime IS NOT NULL),
days AS (SELECT * FROM (VALUES ('Monday', 1), ('Tuesday', 2), ('Wednesday', 3), ('Thursday', 4), ('Friday', 5),
    ('Saturday', 6), ('Sunday', 7)) v(name, dow))
SELECT 'daily' AS profile, CAST(CAST(request_datetime AS DATE) AS VARCHAR) AS key, COUNT(*)::BIGINT AS trips FROM t GROUP BY 2
UNION ALL SELECT 'hourly', CAST(hour(request_datetime) AS VARCHAR), COUNT(*)::BIGINT FROM t GROUP BY 2
UNION ALL SELECT 'day_of_week', d.name, COUNT(t.request_datetime)::BIGINT FROM days d LEFT JOIN t ON isodow(t.request_datetime) = d.dow GROUP BY d.name
UNION ALL SELECT 'monthly', strftime(request_datetime, '%Y-%m'), COUNT(*)::BIGINT FROM t GROUP BY 2
UNION ALL SELECT 'weekend_hourly', CAST(hour(request_datetime) AS VARCHAR), COUNT(*)::BIGINT FROM t WHERE isodow(request_datetime) IN (6, 7) GROUP BY 2
UNION ALL SELECT 'weekday_hourly', CAST(hour(request_datetime) AS VARCHAR), COUNT(*)::BIGINT FROM t WHERE isodow(request_datetime) <= 5 GROUP BY 2
UNION ALL SELECT 'borough', Borough, COUNT(*)::BIGINT FROM joined WHERE Borough IS NOT NULL GROUP BY 2
UNION ALL SELECT 'month_number', CAST(month(request_datetime) AS VARCHAR), COUNT(*)::BIGINT FROM t GROUP BY 2"""

_INGEST_COLUMNS = """hvfhs_license_num, dispatching_base_num, originating_base_num, request_datetime, on_scene_datetime,
       pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, trip_miles, CAST(trip_time AS BIGINT) AS trip_time,
       base_passenger_fare, tolls, bcf, sales_tax, congestion_surcharge, airport_fee, tips, driver_pay,
       shared_request_flag, shared_match_flag, access_a_ride_flag, wav_request_flag, wav_match_flag, cbd_congestion_fee"""

TRIP_FILE_INGEST_SQL = f"""WITH tagged AS (
    SELECT *, 'trips_jan' AS source_file FROM trips_jan
    UNION ALL BY NAME SELECT *, 'trips_feb' AS source_file FROM trips_feb
)
SELECT {_INGEST_COLUMNS}, source_file, CAST(date_trunc('month', request_datetime) AS DATE) AS month_start FROM tagged"""

STREAM_TRIP_INGEST_SQL = """WITH tagged AS (
    SELECT *, 'trips_jan' AS source_file FROM trips_jan
    UNION ALL BY NAME SELECT *, 'trips_feb' AS source_file FROM trips_feb
)
SELECT source_file, request_datetime, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, trip_miles,
       CAST(trip_time AS BIGINT) AS trip_time, base_passenger_fare, hvfhs_license_num, dispatching_base_num,
       cbd_congestion_fee
FROM tagged"""

STREAM_ZONE_HOURLY_DEMAND_SQL = f"""WITH {TRIPS_CTE}
SELECT PULocationID, date_trunc('hour', request_datetime) AS window_start,
       date_trunc('hour', request_datetime) + INTERVAL 1 HOUR AS window_end, COUNT(*)::BIGINT AS trips
FROM trips WHERE PULocationID IS NOT NULL AND request_datetime IS NOT NULL GROUP BY 1, 2, 3"""

STREAM_BOROUGH_TOTALS_SQL = f"""WITH {TRIPS_CTE}, {ZONES_CTE}
SELECT Borough, COUNT(*)::BIGINT AS trips FROM joined WHERE Borough IS NOT NULL GROUP BY 1"""

STREAM_TRIP_DEDUP_SQL = f"""WITH {TRIPS_CTE}
SELECT request_datetime, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, trip_miles,
       CAST(trip_time AS BIGINT) AS trip_time, base_passenger_fare, hvfhs_license_num, dispatching_base_num, driver_pay
FROM (SELECT DISTINCT * FROM trips)"""

STREAM_WEATHER_UPSERT_SQL = """SELECT station_id, observed_at, retrieved_at, temperature_c, precipitation_mm, snowfall_cm,
       wind_speed_kmh, relative_humidity, weather_code, conditions
FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, observed_at ORDER BY retrieved_at DESC) AS rn
    FROM weather_hourly
) WHERE rn = 1"""

_RULES = {
    "request_time": "COALESCE(request_datetime < TIMESTAMP '2024-01-01' OR request_datetime >= TIMESTAMP '2024-03-01', TRUE)",
    "pickup_zone": "PULocationID IS NULL OR NOT EXISTS (SELECT 1 FROM zone_lookup z WHERE z.LocationID = t.PULocationID)",
    "distance": "trip_miles IS NULL OR CAST(trip_miles AS VARCHAR) ILIKE '%nan' OR trip_miles < 0",
    "time_order": "COALESCE(request_datetime > pickup_datetime, FALSE) OR COALESCE(pickup_datetime > dropoff_datetime, FALSE)",
    "duration": "ABS(date_diff('microsecond', pickup_datetime, dropoff_datetime) - CAST(trip_time AS BIGINT) * 1000000) >= 1000000",
}

TRIP_VALIDATION_RUN_SQL = f"""WITH files AS (
    SELECT 'trips_jan' AS source_file, * FROM trips_jan UNION ALL BY NAME SELECT 'trips_feb' AS source_file, * FROM trips_feb
),
checked AS (SELECT source_file, {", ".join(f'({fails}) AS "{rule}"' for rule, fails in _RULES.items())} FROM files t),
judged AS (SELECT *, {" OR ".join(f'"{rule}"' for rule in _RULES)} AS "any" FROM checked)
{" UNION ALL ".join(
    f'''SELECT source_file, '{rule}' AS rule, COUNT(*)::BIGINT AS rows, COUNT(*) FILTER ("{rule}")::BIGINT AS failed FROM judged GROUP BY 1'''
    for rule in [*_RULES, "any"])}"""
