"""Plain SQL statements of the data-quality jobs, for checking them with DuckDB."""

from ridepulse.plans.demand_sql import MISSING_TOKENS_SQL, TRIPS_CTE

REPEATED_TRIP_REPORT_SQL = """WITH g_jan AS (SELECT *, COUNT(*) AS _c FROM trips_jan GROUP BY ALL),
g_feb AS (SELECT *, COUNT(*) AS _c FROM trips_feb GROUP BY ALL)
SELECT 'trips_jan' AS source_file, SUM(_c)::BIGINT AS rows, COUNT(*)::BIGINT AS distinct_rows,
       (SUM(_c) - COUNT(*))::BIGINT AS extra_copies, (COUNT(*) FILTER (WHERE _c > 1))::BIGINT AS repeated_records
FROM g_jan
UNION ALL
SELECT 'trips_feb', SUM(_c)::BIGINT, COUNT(*)::BIGINT, (SUM(_c) - COUNT(*))::BIGINT,
       (COUNT(*) FILTER (WHERE _c > 1))::BIGINT
FROM g_feb"""

TRIP_DEDUP_SQL = f"""WITH {TRIPS_CTE}
SELECT DISTINCT * FROM trips"""

UNMATCHED_LOCATIONS_SQL = f"""WITH {TRIPS_CTE},
keys AS (SELECT DISTINCT LocationID FROM zone_lookup),
total AS (SELECT COUNT(*) AS n FROM trips)
SELECT t.PULocationID, COUNT(*)::BIGINT AS trips, COUNT(*) / ANY_VALUE(total.n) AS share
FROM trips t CROSS JOIN total
WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.LocationID IS NOT DISTINCT FROM t.PULocationID)
GROUP BY t.PULocationID"""

ZONE_LOOKUP_CONFLICTS_SQL = """SELECT LocationID, COUNT(*)::BIGINT AS copies,
       list_sort(list(Zone ORDER BY Zone COLLATE "binary") FILTER (WHERE Zone IS NOT NULL)) AS zones
FROM zone_lookup GROUP BY LocationID HAVING COUNT(*) > 1"""

ZONE_LOOKUP_LOAD_SQL = f"""SELECT LocationID,
       CASE WHEN Borough IN {MISSING_TOKENS_SQL} THEN NULL ELSE Borough END AS Borough,
       CASE WHEN Zone IN {MISSING_TOKENS_SQL} THEN NULL ELSE Zone END AS Zone,
       CASE WHEN service_zone IN {MISSING_TOKENS_SQL} THEN NULL ELSE service_zone END AS service_zone
FROM zone_lookup"""

WEATHER_LATEST_SQL = """SELECT station_id, area, observed_at, retrieved_at, temperature_c, precipitation_mm, snowfall_cm,
       wind_speed_kmh, relative_humidity, weather_code, conditions
FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, observed_at ORDER BY retrieved_at DESC) AS rn
    FROM weather_hourly
) WHERE rn = 1"""

# Layout of each file from the catalog, types in Spark's short names.
_LAYOUT = """SELECT column_name, ordinal_position AS pos,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'BIGINT' THEN 'bigint'
           WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
           ELSE lower(data_type) END AS type
FROM information_schema.columns WHERE table_name = '{table}'"""

TRIP_SCHEMA_DRIFT_SQL = f"""WITH jan AS ({_LAYOUT.format(table='trips_jan')}),
feb AS ({_LAYOUT.format(table='trips_feb')})
SELECT COALESCE(jan.column_name, feb.column_name) AS column_name, jan.type AS jan_type, feb.type AS feb_type,
       CAST(jan.pos AS INTEGER) AS jan_position, CAST(feb.pos AS INTEGER) AS feb_position,
       CASE WHEN jan.column_name IS NULL THEN 'added' WHEN feb.column_name IS NULL THEN 'dropped'
            WHEN jan.type <> feb.type THEN 'retyped' WHEN jan.pos <> feb.pos THEN 'moved' ELSE 'same' END AS status
FROM jan FULL OUTER JOIN feb ON jan.column_name = feb.column_name"""
