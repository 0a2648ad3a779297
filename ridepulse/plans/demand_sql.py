"""Plain SQL statements of the demand jobs, for checking them with another engine.

Each statement runs in DuckDB over views named after the tables
(``trips_jan``, ``trips_feb``, ``zone_lookup``) and computes what the job of
the same name computes.
"""

# NaN is tested through its text form: DuckDB may drop an isnan() filter when the
# Parquet statistics, which leave NaN out, say a column holds no NaN.

# Both monthly files combined by column name, repeats kept.
TRIPS_CTE = """trips AS (
    SELECT * FROM trips_jan UNION ALL BY NAME SELECT * FROM trips_feb
)"""

# Lookup text values read as missing (the default NA tokens of pandas' CSV reader).
MISSING_TOKENS_SQL = (
    "('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', "
    "'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"
)

# Zone lookup with the tokens nulled, and trips left-joined to it null-safely.
ZONES_CTE = f"""zones AS (
    SELECT LocationID,
           CASE WHEN Borough IN {MISSING_TOKENS_SQL} THEN NULL ELSE Borough END AS Borough,
           CASE WHEN Zone IN {MISSING_TOKENS_SQL} THEN NULL ELSE Zone END AS Zone,
           CASE WHEN service_zone IN {MISSING_TOKENS_SQL} THEN NULL ELSE service_zone END AS service_zone
    FROM zone_lookup
),
joined AS (
    SELECT t.*, z.LocationID, z.Borough, z.Zone, z.service_zone
    FROM trips t LEFT JOIN zones z ON t.PULocationID IS NOT DISTINCT FROM z.LocationID
)"""

DAILY_DEMAND_SQL = f"""WITH {TRIPS_CTE}
SELECT CAST(request_datetime AS DATE) AS date, COUNT(*)::BIGINT AS trips
FROM trips WHERE request_datetime IS NOT NULL GROUP BY 1"""

HOURLY_DEMAND_SQL = f"""WITH {TRIPS_CTE}
SELECT CAST(hour(request_datetime) AS INTEGER) AS hour, COUNT(*)::BIGINT AS trips
FROM trips WHERE request_datetime IS NOT NULL GROUP BY 1"""

DAY_OF_WEEK_DEMAND_SQL = f"""WITH {TRIPS_CTE},
days AS (
    SELECT * FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'),
                          (4, 'Friday'), (5, 'Saturday'), (6, 'Sunday')) v(day_index, day_of_week)
),
counts AS (
    SELECT CAST(isodow(request_datetime) - 1 AS INTEGER) AS day_index, COUNT(*) AS trips
    FROM trips WHERE request_datetime IS NOT NULL GROUP BY 1
)
SELECT CAST(d.day_index AS INTEGER) AS day_index, d.day_of_week, COALESCE(c.trips, 0)::BIGINT AS trips
FROM days d LEFT JOIN counts c ON d.day_index = c.day_index"""

MONTHLY_DEMAND_SQL = f"""WITH {TRIPS_CTE}
SELECT CAST(date_trunc('month', request_datetime) AS DATE) AS month_start, COUNT(*)::BIGINT AS trips
FROM trips WHERE request_datetime IS NOT NULL GROUP BY 1"""

WEEKEND_HOURLY_DEMAND_SQL = f"""WITH {TRIPS_CTE}
SELECT CAST(hour(request_datetime) AS INTEGER) AS hour, COUNT(*)::BIGINT AS trips
FROM trips WHERE isodow(request_datetime) IN (6, 7) GROUP BY 1"""

WEEKDAY_HOURLY_DEMAND_SQL = f"""WITH {TRIPS_CTE}
SELECT CAST(hour(request_datetime) AS INTEGER) AS hour, COUNT(*)::BIGINT AS trips
FROM trips WHERE isodow(request_datetime) BETWEEN 1 AND 5 GROUP BY 1"""

BOROUGH_DEMAND_SQL = f"""WITH {TRIPS_CTE}, {ZONES_CTE},
counts AS (SELECT Borough, COUNT(*) AS trips FROM joined WHERE Borough IS NOT NULL GROUP BY 1)
SELECT Borough, trips::BIGINT AS trips,
       CAST(row_number() OVER (ORDER BY trips DESC, Borough COLLATE "binary" ASC) AS INTEGER) AS rank
FROM counts"""

MONTH_NUMBER_DEMAND_SQL = f"""WITH {TRIPS_CTE}
SELECT CAST(month(request_datetime) AS INTEGER) AS month, COUNT(*)::BIGINT AS trips
FROM trips WHERE request_datetime IS NOT NULL GROUP BY 1"""

DAILY_DEMAND_BY_MONTH_SQL = f"""WITH {TRIPS_CTE}
SELECT CAST(month(request_datetime) AS INTEGER) AS month, CAST(request_datetime AS DATE) AS date,
       COUNT(*)::BIGINT AS trips
FROM trips WHERE request_datetime IS NOT NULL GROUP BY 1, 2"""

DURATION_FREQUENCY_SQL = f"""WITH {TRIPS_CTE}
SELECT CAST(floor(trip_time / 60) AS BIGINT) AS trip_duration, COUNT(*)::BIGINT AS trips
FROM trips WHERE trip_time IS NOT NULL GROUP BY 1"""

DISTANCE_FREQUENCY_SQL = f"""WITH {TRIPS_CTE}
SELECT trip_miles + 0.0 AS trip_miles, COUNT(*)::BIGINT AS trips
FROM trips WHERE trip_miles IS NOT NULL AND NOT (CAST(trip_miles AS VARCHAR) ILIKE '%nan') GROUP BY 1"""

HOUR_OF_WEEK_DEMAND_SQL = f"""WITH {TRIPS_CTE},
cells AS (SELECT d AS day_index, h AS hour FROM range(7) r1(d), range(24) r2(h)),
counts AS (
    SELECT isodow(request_datetime) - 1 AS day_index, hour(request_datetime) AS hour, COUNT(*) AS trips
    FROM trips WHERE request_datetime IS NOT NULL GROUP BY 1, 2
)
SELECT CAST(c.day_index AS INTEGER) AS day_index, CAST(c.hour AS INTEGER) AS hour,
       COALESCE(n.trips, 0)::BIGINT AS trips
FROM cells c LEFT JOIN counts n ON c.day_index = n.day_index AND c.hour = n.hour"""

DAY_TYPE_HOURLY_MEAN_SQL = f"""WITH {TRIPS_CTE},
dates AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2024-01-01', DATE '2024-03-01', INTERVAL 1 DAY) r(d)),
days AS (
    SELECT CASE WHEN isodow(date) IN (6, 7) THEN 'weekend' ELSE 'weekday' END AS day_type, COUNT(*) AS days
    FROM dates GROUP BY 1
),
grid AS (SELECT day_type, days, h AS hour FROM days, range(24) r(h)),
counts AS (
    SELECT CASE WHEN isodow(request_datetime) IN (6, 7) THEN 'weekend' ELSE 'weekday' END AS day_type,
           hour(request_datetime) AS hour, COUNT(*) AS trips
    FROM trips
    WHERE request_datetime >= TIMESTAMP '2024-01-01 00:00:00' AND request_datetime < TIMESTAMP '2024-03-01 00:00:00'
    GROUP BY 1, 2
)
SELECT g.day_type, CAST(g.hour AS INTEGER) AS hour, COALESCE(c.trips, 0)::BIGINT AS trips,
       g.days::BIGINT AS days, COALESCE(c.trips, 0) / g.days AS mean_per_day
FROM grid g LEFT JOIN counts c ON g.day_type = c.day_type AND g.hour = c.hour"""

DAILY_DEMAND_TREND_SQL = f"""WITH {TRIPS_CTE},
dates AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2024-01-01', DATE '2024-03-01', INTERVAL 1 DAY) r(d)),
counts AS (
    SELECT CAST(request_datetime AS DATE) AS date, COUNT(*) AS trips FROM trips
    WHERE request_datetime >= TIMESTAMP '2024-01-01 00:00:00' AND request_datetime < TIMESTAMP '2024-03-01 00:00:00'
    GROUP BY 1
),
daily AS (SELECT d.date, COALESCE(c.trips, 0)::BIGINT AS trips FROM dates d LEFT JOIN counts c ON d.date = c.date),
lagged AS (
    SELECT date, trips,
           CASE WHEN row_number() OVER (ORDER BY date) >= 7
                THEN avg(trips) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS mean_7d,
           lag(trips, 7) OVER (ORDER BY date) AS trips_week_before
    FROM daily
)
SELECT date, trips, mean_7d, trips_week_before,
       CASE WHEN trips_week_before <> 0 THEN (trips - trips_week_before) / trips_week_before END AS week_change
FROM lagged"""

ZONE_HOURLY_DEMAND_SQL = f"""WITH {TRIPS_CTE}
SELECT PULocationID, CAST(request_datetime AS DATE) AS date, CAST(hour(request_datetime) AS INTEGER) AS hour,
       COUNT(*)::BIGINT AS trips
FROM trips WHERE PULocationID IS NOT NULL AND request_datetime IS NOT NULL GROUP BY 1, 2, 3"""

ZONE_HOURLY_SERIES_SQL = f"""WITH {TRIPS_CTE},
counts AS (
    SELECT PULocationID, date_trunc('hour', request_datetime) AS hour_start, COUNT(*) AS trips FROM trips
    WHERE PULocationID IS NOT NULL
      AND request_datetime >= TIMESTAMP '2024-01-01 00:00:00' AND request_datetime < TIMESTAMP '2024-03-01 00:00:00'
    GROUP BY 1, 2
),
zones AS (SELECT DISTINCT PULocationID FROM counts),
hours AS (SELECT h AS hour_start FROM range(TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-03-01 00:00:00', INTERVAL 1 HOUR) r(h))
SELECT z.PULocationID, h.hour_start, COALESCE(c.trips, 0)::BIGINT AS trips
FROM zones z CROSS JOIN hours h
LEFT JOIN counts c ON c.PULocationID = z.PULocationID AND c.hour_start = h.hour_start"""

LICENSEE_MONTHLY_SHARE_SQL = f"""WITH {TRIPS_CTE},
counts AS (
    SELECT CAST(date_trunc('month', request_datetime) AS DATE) AS month_start, hvfhs_license_num, COUNT(*) AS trips
    FROM trips WHERE request_datetime IS NOT NULL AND hvfhs_license_num IS NOT NULL GROUP BY 1, 2
)
SELECT month_start, hvfhs_license_num, trips::BIGINT AS trips,
       trips / SUM(trips) OVER (PARTITION BY month_start) AS share
FROM counts"""

MONTHLY_SHARE_SQL = f"""WITH {TRIPS_CTE},
counts AS (
    SELECT CAST(date_trunc('month', request_datetime) AS DATE) AS month_start, COUNT(*) AS trips
    FROM trips WHERE request_datetime IS NOT NULL GROUP BY 1
)
SELECT month_start, trips::BIGINT AS trips, (SUM(trips) OVER ())::BIGINT AS total,
       trips / SUM(trips) OVER () AS share
FROM counts"""

PEAK_HOURS_SQL = f"""WITH {TRIPS_CTE},
typed AS (
    SELECT hour(request_datetime) AS hour,
           CASE WHEN isodow(request_datetime) IN (6, 7) THEN 'weekend' ELSE 'weekday' END AS day_type
    FROM trips WHERE request_datetime IS NOT NULL
),
counts AS (
    SELECT day_type, hour, COUNT(*) AS trips FROM typed GROUP BY 1, 2
    UNION ALL SELECT 'all', hour, COUNT(*) FROM typed GROUP BY 2
),
grid AS (SELECT t AS day_type, h AS hour FROM (VALUES ('all'), ('weekday'), ('weekend')) v(t), range(24) r(h)),
full_counts AS (
    SELECT g.day_type, g.hour, COALESCE(c.trips, 0) AS trips
    FROM grid g LEFT JOIN counts c ON g.day_type = c.day_type AND g.hour = c.hour
),
neighbours AS (
    SELECT a.day_type, a.hour, a.trips, p.trips AS prev, n.trips AS next
    FROM full_counts a
    JOIN full_counts p ON p.day_type = a.day_type AND p.hour = (a.hour + 23) % 24
    JOIN full_counts n ON n.day_type = a.day_type AND n.hour = (a.hour + 1) % 24
)
SELECT day_type, CAST(hour AS INTEGER) AS hour, trips::BIGINT AS trips,
       CAST(row_number() OVER (PARTITION BY day_type ORDER BY trips DESC, hour ASC) AS INTEGER) AS rank
FROM neighbours WHERE trips > prev AND trips >= next"""

SHORT_TRIP_SHARE_SQL = f"""WITH {TRIPS_CTE},
flags AS (
    SELECT COALESCE(trip_miles < 15 AND NOT (CAST(trip_miles AS VARCHAR) ILIKE '%nan'), FALSE) AS d,
           COALESCE(trip_time < 1800, FALSE) AS t
    FROM trips
)
SELECT COUNT(*)::BIGINT AS total,
       CASE WHEN COUNT(*) > 0 THEN COUNT(*) FILTER (WHERE d) / COUNT(*) END AS share_short_distance,
       CASE WHEN COUNT(*) > 0 THEN COUNT(*) FILTER (WHERE t) / COUNT(*) END AS share_short_time,
       CASE WHEN COUNT(*) > 0 THEN COUNT(*) FILTER (WHERE d AND t) / COUNT(*) END AS share_both
FROM flags"""

OUT_OF_PERIOD_SQL = f"""WITH {TRIPS_CTE}
SELECT CAST(date_trunc('month', request_datetime) AS DATE) AS month_start, COUNT(*)::BIGINT AS trips
FROM trips
WHERE request_datetime < TIMESTAMP '2024-01-01 00:00:00' OR request_datetime >= TIMESTAMP '2024-03-01 00:00:00'
GROUP BY 1"""

TOP_ZONES_SQL = f"""WITH {TRIPS_CTE}, {ZONES_CTE},
counts AS (SELECT Zone, COUNT(*) AS trips FROM joined WHERE Zone IS NOT NULL GROUP BY 1),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY trips DESC, Zone COLLATE "binary" ASC) AS INTEGER) AS rank, Zone,
           trips::BIGINT AS trips
    FROM counts
)
SELECT * FROM ranked WHERE rank <= 10"""

BOROUGH_HOURLY_DAY_TYPE_DEMAND_SQL = f"""WITH {TRIPS_CTE}, {ZONES_CTE}
SELECT Borough, CASE WHEN isodow(request_datetime) IN (6, 7) THEN 'weekend' ELSE 'weekday' END AS day_type,
       CAST(hour(request_datetime) AS INTEGER) AS hour, COUNT(*)::BIGINT AS trips
FROM joined WHERE Borough IS NOT NULL AND request_datetime IS NOT NULL GROUP BY 1, 2, 3"""

OD_BOROUGH_FLOWS_SQL = f"""WITH {TRIPS_CTE}, {ZONES_CTE}
SELECT p.Borough AS pickup_borough, d.Borough AS dropoff_borough, COUNT(*)::BIGINT AS trips
FROM trips t
JOIN zones p ON t.PULocationID IS NOT DISTINCT FROM p.LocationID
JOIN zones d ON t.DOLocationID IS NOT DISTINCT FROM d.LocationID
WHERE p.Borough IS NOT NULL AND d.Borough IS NOT NULL
GROUP BY 1, 2"""

DRIVER_PAY_SHARE_SQL = f"""WITH {TRIPS_CTE},
kept AS (
    SELECT * FROM trips
    WHERE request_datetime IS NOT NULL AND base_passenger_fare IS NOT NULL AND NOT (CAST(base_passenger_fare AS VARCHAR) ILIKE '%nan')
      AND driver_pay IS NOT NULL AND NOT (CAST(driver_pay AS VARCHAR) ILIKE '%nan')
)
SELECT CAST(date_trunc('month', request_datetime) AS DATE) AS month_start, hvfhs_license_num,
       COUNT(*)::BIGINT AS trips, SUM(base_passenger_fare) AS fare_total, SUM(driver_pay) AS driver_pay_total,
       CASE WHEN SUM(base_passenger_fare) <> 0 THEN SUM(driver_pay) / SUM(base_passenger_fare) END AS pay_share
FROM kept GROUP BY 1, 2"""

ZONE_SHARE_SHIFT_SQL = f"""WITH {TRIPS_CTE},
counts AS (
    SELECT PULocationID,
           COUNT(*) FILTER (WHERE request_datetime >= TIMESTAMP '2024-01-01 00:00:00'
                              AND request_datetime < TIMESTAMP '2024-02-01 00:00:00') AS first_trips,
           COUNT(*) FILTER (WHERE request_datetime >= TIMESTAMP '2024-02-01 00:00:00'
                              AND request_datetime < TIMESTAMP '2024-03-01 00:00:00') AS second_trips
    FROM trips
    WHERE PULocationID IS NOT NULL
      AND request_datetime >= TIMESTAMP '2024-01-01 00:00:00' AND request_datetime < TIMESTAMP '2024-03-01 00:00:00'
    GROUP BY 1
),
shares AS (
    SELECT PULocationID, first_trips::BIGINT AS first_trips, second_trips::BIGINT AS second_trips,
           CASE WHEN SUM(first_trips) OVER () <> 0 THEN first_trips / SUM(first_trips) OVER () END AS first_share,
           CASE WHEN SUM(second_trips) OVER () <> 0 THEN second_trips / SUM(second_trips) OVER () END AS second_share
    FROM counts
)
SELECT *, second_share - first_share AS share_change FROM shares"""

ZONE_HOURLY_SPEED_SQL = f"""WITH {TRIPS_CTE}
SELECT PULocationID, (isodow(request_datetime) - 1)::INT AS day_index, hour(request_datetime)::INT AS hour,
       COUNT(*) AS trips, quantile_cont(trip_miles * 3600 / trip_time, 0.5) AS median_mph
FROM trips
WHERE trip_miles < 50 AND trip_time > 0 AND trip_time < 10860 AND base_passenger_fare > 0 AND base_passenger_fare < 150
  AND PULocationID IS NOT NULL AND request_datetime IS NOT NULL
GROUP BY 1, 2, 3"""

PICKUP_WAIT_PROFILE_SQL = f"""WITH {TRIPS_CTE},
waits AS (
    SELECT PULocationID, hour(request_datetime)::INT AS hour,
           (epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 60e6 AS wait
    FROM trips WHERE PULocationID IS NOT NULL AND pickup_datetime >= request_datetime
)
SELECT PULocationID, hour, COUNT(*) AS trips, quantile_cont(wait, 0.5) AS wait_p50, quantile_cont(wait, 0.9) AS wait_p90
FROM waits GROUP BY 1, 2"""
