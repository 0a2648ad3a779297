"""Plain SQL statements of the forecast-baseline and correlation jobs (DuckDB)."""

from ridepulse.plans.demand_sql import TRIPS_CTE
from ridepulse.plans.quality_sql import WEATHER_LATEST_SQL

SEASONAL_NAIVE_FORECAST_SQL = f"""WITH {TRIPS_CTE},
zones AS (
    SELECT DISTINCT PULocationID FROM trips
    WHERE PULocationID IS NOT NULL
      AND request_datetime >= TIMESTAMP '2024-01-01 00:00:00' AND request_datetime < TIMESTAMP '2024-02-01 00:00:00'
),
counts AS (
    SELECT PULocationID, date_trunc('hour', request_datetime) AS hour_start, COUNT(*) AS trips
    FROM trips WHERE PULocationID IS NOT NULL AND request_datetime IS NOT NULL GROUP BY 1, 2
),
hours AS (SELECT h AS hour_start FROM range(TIMESTAMP '2024-02-01 00:00:00', TIMESTAMP '2024-03-01 00:00:00', INTERVAL 1 HOUR) r(h))
SELECT z.PULocationID, h.hour_start, COALESCE(p.trips, 0)::BIGINT AS forecast, COALESCE(c.trips, 0)::BIGINT AS actual
FROM zones z CROSS JOIN hours h
LEFT JOIN counts p ON p.PULocationID = z.PULocationID AND p.hour_start = h.hour_start - INTERVAL 7 DAY
LEFT JOIN counts c ON c.PULocationID = z.PULocationID AND c.hour_start = h.hour_start"""

FORECAST_BACKTEST_SQL = f"""WITH f AS ({SEASONAL_NAIVE_FORECAST_SQL})
SELECT PULocationID, COUNT(*)::BIGINT AS hours, SUM(actual)::BIGINT AS actual_total,
       SUM(abs(forecast - actual))::BIGINT AS abs_error, SUM(abs(forecast - actual)) / COUNT(*) AS mae,
       sqrt(AVG((forecast - actual) * (forecast - actual))) AS rmse,
       CASE WHEN SUM(actual) <> 0 THEN SUM(abs(forecast - actual)) / SUM(actual) END AS wape
FROM f GROUP BY PULocationID"""

DEMAND_FEATURE_CORRELATION_SQL = f"""WITH {TRIPS_CTE},
hours AS (SELECT h AS hour_start FROM range(TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-03-01 00:00:00', INTERVAL 1 HOUR) r(h)),
counts AS (SELECT date_trunc('hour', request_datetime) AS hour_start, COUNT(*) AS trips FROM trips GROUP BY 1),
latest AS ({WEATHER_LATEST_SQL}),
w AS (
    SELECT observed_at AS hour_start, round(AVG(temperature_c), 9) AS temperature_c,
           round(AVG(precipitation_mm), 9) AS precipitation_mm, round(AVG(snowfall_cm), 9) AS snowfall_cm,
           round(AVG(wind_speed_kmh), 9) AS wind_speed_kmh, round(AVG(relative_humidity::DOUBLE), 9) AS relative_humidity
    FROM latest GROUP BY 1
),
t AS (
    SELECT h.hour_start, COALESCE(c.trips, 0)::DOUBLE AS y, hour(h.hour_start)::DOUBLE AS hour,
           (isodow(h.hour_start) - 1)::DOUBLE AS day_index,
           CASE WHEN isodow(h.hour_start) IN (6, 7) THEN 1.0 ELSE 0.0 END AS weekend,
           w.temperature_c, w.precipitation_mm, w.snowfall_cm, w.wind_speed_kmh, w.relative_humidity
    FROM hours h LEFT JOIN counts c ON c.hour_start = h.hour_start LEFT JOIN w ON w.hour_start = h.hour_start
),
long AS (
    SELECT feature, x, y FROM t UNPIVOT (x FOR feature IN (hour, day_index, weekend, temperature_c, precipitation_mm,
        snowfall_cm, wind_speed_kmh, relative_humidity))
    WHERE x IS NOT NULL
),
ranked AS (
    SELECT feature,
           rank() OVER (PARTITION BY feature ORDER BY x) + (COUNT(*) OVER (PARTITION BY feature, x) - 1) / 2.0 AS rx,
           rank() OVER (PARTITION BY feature ORDER BY y) + (COUNT(*) OVER (PARTITION BY feature, y) - 1) / 2.0 AS ry
    FROM long
),
names AS (SELECT * FROM (VALUES ('hour'), ('day_index'), ('weekend'), ('temperature_c'), ('precipitation_mm'),
    ('snowfall_cm'), ('wind_speed_kmh'), ('relative_humidity')) v(feature)),
stats AS (
    SELECT feature, COUNT(*) AS n, corr(rx, ry) AS rho, stddev_pop(rx) AS sx, stddev_pop(ry) AS sy
    FROM ranked GROUP BY feature
)
SELECT names.feature, COALESCE(n, 0)::BIGINT AS n, CASE WHEN sx > 0 AND sy > 0 THEN rho END AS rho
FROM names LEFT JOIN stats ON names.feature = stats.feature"""

ZONE_DEMAND_ANOMALIES_SQL = f"""WITH {TRIPS_CTE},
counts AS (
    SELECT PULocationID, CAST(request_datetime AS DATE) AS date, COUNT(*) AS trips FROM trips
    WHERE PULocationID IS NOT NULL AND request_datetime >= TIMESTAMP '2024-01-01' AND request_datetime < TIMESTAMP '2024-03-01' GROUP BY 1, 2
),
days AS (
    SELECT z.PULocationID, CAST(d AS DATE) AS date, COALESCE(c.trips, 0)::BIGINT AS trips
    FROM (SELECT DISTINCT PULocationID FROM counts) z CROSS JOIN range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-01', INTERVAL 1 DAY) r(d)
    LEFT JOIN counts c ON c.PULocationID = z.PULocationID AND c.date = d
),
others AS (
    SELECT a.*, b.trips AS other FROM days a JOIN days b
    ON a.PULocationID = b.PULocationID AND isodow(a.date) = isodow(b.date) AND a.date != b.date
),
middle AS (SELECT PULocationID, date, ANY_VALUE(trips) AS trips, MEDIAN(other) AS expected FROM others GROUP BY 1, 2),
spread AS (
    SELECT o.PULocationID, o.date, GREATEST(1.4826 * MEDIAN(ABS(o.other - m.expected)), SQRT(ANY_VALUE(m.expected) + 1)) AS spread
    FROM others o JOIN middle m USING (PULocationID, date) GROUP BY 1, 2
)
SELECT PULocationID, date, trips, expected, (trips - expected) / spread AS score, ABS((trips - expected) / spread) >= 4 AS unusual
FROM middle JOIN spread USING (PULocationID, date)"""
