"""Plain SQL statements of the fleet jobs (DuckDB)."""

from ridepulse.plans.demand_sql import TRIPS_CTE

TRIPS_UNDER_WAY_SQL = f"""WITH {TRIPS_CTE},
rides AS (SELECT DISTINCT * FROM trips),
names AS (SELECT DISTINCT hvfhs_license_num FROM rides),
hours AS (
    SELECT hvfhs_license_num, h AS hour_start FROM names
    CROSS JOIN range(TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-03-01 00:00:00', INTERVAL 1 HOUR) r(h)
),
changes AS (
    SELECT hvfhs_license_num, pickup_datetime AS t, 1 AS d FROM rides WHERE dropoff_datetime > pickup_datetime
    UNION ALL SELECT hvfhs_license_num, dropoff_datetime, -1 FROM rides WHERE dropoff_datetime > pickup_datetime
    UNION ALL SELECT hvfhs_license_num, hour_start, 0 FROM hours
),
moments AS (SELECT hvfhs_license_num, t, SUM(d) AS d FROM changes GROUP BY 1, 2),
running AS (
    SELECT hvfhs_license_num, t, SUM(d) OVER w AS n, LEAD(t) OVER w AS until FROM moments
    WINDOW w AS (PARTITION BY hvfhs_license_num ORDER BY t)
)
SELECT hvfhs_license_num, date_trunc('hour', t) AS hour_start, MAX(n)::BIGINT AS peak_trips,
       SUM(n * date_diff('microsecond', t, LEAST(COALESCE(until, date_trunc('hour', t) + INTERVAL 1 HOUR),
                                                 date_trunc('hour', t) + INTERVAL 1 HOUR))) / 3.6e9 AS mean_trips
FROM running WHERE t >= TIMESTAMP '2024-01-01 00:00:00' AND t < TIMESTAMP '2024-03-01 00:00:00' GROUP BY 1, 2"""

ZONE_VEHICLE_BALANCE_SQL = f"""WITH {TRIPS_CTE},
moves AS (
    SELECT PULocationID AS LocationID, pickup_datetime AS t, 1 AS departures, 0 AS arrivals FROM trips
    UNION ALL SELECT DOLocationID, dropoff_datetime, 0, 1 FROM trips
),
counts AS (
    SELECT LocationID, date_trunc('hour', t) AS hour_start, SUM(departures)::BIGINT AS departures, SUM(arrivals)::BIGINT AS arrivals
    FROM moves WHERE LocationID IS NOT NULL AND t >= TIMESTAMP '2024-01-01 00:00:00' AND t < TIMESTAMP '2024-03-01 00:00:00'
    GROUP BY 1, 2
)
SELECT a.*, a.arrivals - a.departures AS net,
       (SELECT SUM(b.arrivals - b.departures) FROM counts b WHERE b.LocationID = a.LocationID
        AND CAST(b.hour_start AS DATE) = CAST(a.hour_start AS DATE) AND b.hour_start <= a.hour_start)::BIGINT AS day_balance
FROM counts a"""
