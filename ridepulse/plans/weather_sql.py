"""Plain SQL statements of the jobs that join demand with weather (DuckDB)."""

from ridepulse.plans.demand_sql import MISSING_TOKENS_SQL, TRIPS_CTE, ZONE_HOURLY_SERIES_SQL, ZONES_CTE
from ridepulse.plans.quality_sql import WEATHER_LATEST_SQL

BOROUGH_HOURLY_WEATHER_DEMAND_SQL = f"""WITH {TRIPS_CTE}, {ZONES_CTE},
latest AS ({WEATHER_LATEST_SQL}),
stations AS (SELECT station_id, MIN(area) AS area FROM latest GROUP BY station_id),
hours AS (SELECT h AS hour_start FROM range(TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-03-01 00:00:00', INTERVAL 1 HOUR) r(h)),
counts AS (
    SELECT lower(trim(Borough)) AS a, date_trunc('hour', request_datetime) AS hour_start, COUNT(*) AS trips
    FROM joined
    WHERE Borough IS NOT NULL
      AND request_datetime >= TIMESTAMP '2024-01-01 00:00:00' AND request_datetime < TIMESTAMP '2024-03-01 00:00:00'
    GROUP BY 1, 2
)
SELECT s.station_id, s.area, h.hour_start, COALESCE(c.trips, 0)::BIGINT AS trips,
       w.temperature_c, w.precipitation_mm, w.snowfall_cm, w.wind_speed_kmh
FROM stations s CROSS JOIN hours h
LEFT JOIN counts c ON c.a = lower(trim(s.area)) AND c.hour_start = h.hour_start
LEFT JOIN latest w ON w.station_id = s.station_id AND w.observed_at = h.hour_start"""

DEMAND_FEATURE_BUILD_SQL = f"""WITH series AS ({ZONE_HOURLY_SERIES_SQL}),
past AS (
    SELECT *, LAG(trips, 1) OVER w AS lag_1h, LAG(trips, 24) OVER w AS lag_24h, LAG(trips, 168) OVER w AS lag_168h,
           CASE WHEN ROW_NUMBER() OVER w > 168
                THEN AVG(trips) OVER (PARTITION BY PULocationID ORDER BY hour_start ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) END AS mean_168h
    FROM series WINDOW w AS (PARTITION BY PULocationID ORDER BY hour_start)
),
boroughs AS (
    SELECT LocationID, MIN(CASE WHEN Borough NOT IN {MISSING_TOKENS_SQL} THEN Borough END) AS Borough FROM zone_lookup GROUP BY 1
),
hours AS (SELECT DISTINCT hour_start FROM series),
known AS (
    SELECT h.hour_start, lower(trim(w.area)) AS area_key, w.* FROM hours h
    JOIN weather_hourly w ON w.observed_at <= h.hour_start AND w.retrieved_at <= h.hour_start
    QUALIFY ROW_NUMBER() OVER (PARTITION BY h.hour_start, lower(trim(w.area)) ORDER BY observed_at DESC, retrieved_at DESC, station_id) = 1
)
SELECT p.PULocationID, p.hour_start, p.trips, CAST(hour(p.hour_start) AS INTEGER) AS hour,
       CAST(isodow(p.hour_start) - 1 AS INTEGER) AS day_index, isodow(p.hour_start) >= 6 AS weekend,
       p.lag_1h, p.lag_24h, p.lag_168h, p.mean_168h, b.Borough,
       k.observed_at, k.temperature_c, k.precipitation_mm, k.snowfall_cm, k.wind_speed_kmh
FROM past p LEFT JOIN boroughs b ON b.LocationID = p.PULocationID
LEFT JOIN known k ON k.hour_start = p.hour_start AND k.area_key = lower(trim(b.Borough))"""

BOROUGH_WEATHER_ELASTICITY_SQL = f"""WITH hourly AS ({BOROUGH_HOURLY_WEATHER_DEMAND_SQL}),
known AS (SELECT *, CASE WHEN precipitation_mm::VARCHAR <> 'nan' THEN precipitation_mm > 0 END AS wet FROM hourly),
means AS (
    SELECT station_id, area, (isodow(hour_start) - 1)::INT AS day_index, hour(hour_start)::INT AS hour,
           COUNT(*) FILTER (wet) AS wet_hours, COUNT(*) FILTER (NOT wet) AS dry_hours,
           AVG(trips) FILTER (wet) AS wet_mean, AVG(trips) FILTER (NOT wet) AS dry_mean
    FROM known GROUP BY 1, 2, 3, 4
)
SELECT *, CASE WHEN dry_mean <> 0 THEN (wet_mean - dry_mean) / dry_mean END AS change FROM means"""
