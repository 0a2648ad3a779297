"""Plain SQL statements of the histogram, pair-grid and density jobs (DuckDB)."""

from ridepulse.plans.demand_sql import TRIPS_CTE, ZONES_CTE

# Measures with NaN read as missing and the three cleaning rules as flags.
_RULES_CTE = f"""{TRIPS_CTE},
s AS (
    SELECT trip_miles, CAST(floor(trip_time / 60) AS BIGINT) AS trip_duration, base_passenger_fare,
           COALESCE(trip_miles < 50 AND NOT (CAST(trip_miles AS VARCHAR) ILIKE '%nan'), FALSE) AS dist,
           COALESCE(trip_time < 10860, FALSE) AS dur,
           COALESCE(base_passenger_fare > 0 AND base_passenger_fare < 150 AND NOT (CAST(base_passenger_fare AS VARCHAR) ILIKE '%nan'), FALSE) AS fare
    FROM trips
),
sizes AS (
    SELECT 'duration' AS series, COUNT(*) AS v FROM s WHERE trip_duration IS NOT NULL GROUP BY trip_duration
    UNION ALL
    SELECT 'distance', COUNT(*) FROM s WHERE trip_miles IS NOT NULL AND NOT (CAST(trip_miles AS VARCHAR) ILIKE '%nan') GROUP BY trip_miles
)"""


def _histogram(values_sql: str, names: list[str], bins: int, label: str) -> str:
    """Equal-width histogram over (series, v) rows with numpy's bin-edge rule."""
    listed = ", ".join(f"('{n}')" for n in names)
    return f"""vals AS ({values_sql}),
ok AS (SELECT series, v::DOUBLE AS v FROM vals WHERE v IS NOT NULL AND NOT (CAST(v::DOUBLE AS VARCHAR) ILIKE '%nan')),
rng AS (SELECT series, MIN(v) AS vmin, MAX(v) AS vmax FROM ok GROUP BY series),
named AS (SELECT * FROM (VALUES {listed}) t(series)),
b AS (
    SELECT n.series,
           CASE WHEN vmin IS NULL THEN 0.0 WHEN vmin = vmax THEN vmin - 0.5 ELSE vmin END::DOUBLE AS lo,
           CASE WHEN vmax IS NULL THEN 1.0 WHEN vmin = vmax THEN vmax + 0.5 ELSE vmax END::DOUBLE AS hi
    FROM named n LEFT JOIN rng r ON n.series = r.series
),
guess AS (
    SELECT v.series, v.v::DOUBLE AS v, b.lo, b.hi, (b.hi - b.lo) / {bins} AS w,
           LEAST(CAST(floor((v.v - b.lo) * {float(bins)} / (b.hi - b.lo)) AS INTEGER), {bins - 1}) AS g
    FROM ok v JOIN b ON v.series = b.series
),
fixed AS (
    SELECT series,
           CASE WHEN v < lo + CAST(g AS DOUBLE) * w THEN g - 1
                WHEN v >= lo + CAST(g + 1 AS DOUBLE) * w AND g < {bins - 1} THEN g + 1 ELSE g END AS bin
    FROM guess
),
counts AS (SELECT series, bin, COUNT(*) AS n FROM fixed GROUP BY series, bin),
grid AS (SELECT series, lo, hi, CAST(i AS INTEGER) AS bin FROM b, range({bins}) r(i))
SELECT grid.series AS {label}, grid.bin, grid.lo + CAST(grid.bin AS DOUBLE) * ((grid.hi - grid.lo) / {bins}) AS lo,
       grid.lo + CAST(grid.bin + 1 AS DOUBLE) * ((grid.hi - grid.lo) / {bins}) AS hi,
       COALESCE(counts.n, 0)::BIGINT AS n
FROM grid LEFT JOIN counts ON grid.series = counts.series AND grid.bin = counts.bin"""


_STAGE_VALUES = """SELECT 'distance|trip_miles' AS series, trip_miles AS v FROM s WHERE dist
    UNION ALL SELECT 'distance_duration|trip_duration', trip_duration FROM s WHERE dist AND dur
    UNION ALL SELECT 'distance_duration|base_passenger_fare', base_passenger_fare FROM s WHERE dist AND dur
    UNION ALL SELECT 'clean|base_passenger_fare', base_passenger_fare FROM s WHERE dist AND dur AND fare"""
_STAGE_NAMES = [
    "distance|trip_miles", "distance_duration|trip_duration", "distance_duration|base_passenger_fare",
    "clean|base_passenger_fare",
]

VALUE_HISTOGRAMS_SQL = f"""WITH {_RULES_CTE},
{_histogram(_STAGE_VALUES, _STAGE_NAMES, 50, 'series')}"""
VALUE_HISTOGRAMS_SQL = f"""SELECT split_part(series, '|', 1) AS stage, split_part(series, '|', 2) AS measure, bin, lo, hi, n
FROM ({VALUE_HISTOGRAMS_SQL})"""

FREQUENCY_HISTOGRAMS_SQL = f"""WITH {_RULES_CTE},
{_histogram("SELECT series, v FROM sizes", ["duration", "distance"], 50, 'series')}"""

DISTRIBUTION_CHART_RUN_SQL = f"""WITH {_RULES_CTE},
{_histogram(_STAGE_VALUES + " UNION ALL SELECT series, v FROM sizes", _STAGE_NAMES + ["duration", "distance"], 50, 'series')}"""
DISTRIBUTION_CHART_RUN_SQL = f"""SELECT CASE series WHEN 'distance|trip_miles' THEN 'miles_distance'
           WHEN 'distance_duration|trip_duration' THEN 'duration_distance_duration'
           WHEN 'distance_duration|base_passenger_fare' THEN 'fare_distance_duration'
           WHEN 'clean|base_passenger_fare' THEN 'fare_clean'
           WHEN 'duration' THEN 'duration_group_sizes' WHEN 'distance' THEN 'distance_group_sizes' END AS chart,
       bin, lo, hi, n
FROM ({DISTRIBUTION_CHART_RUN_SQL})"""

# Cleaned, zone-joined trips (lookup fan-out kept).
_CLEANED_CTE = f"""{TRIPS_CTE}, {ZONES_CTE},
cleaned AS (
    SELECT Zone, trip_miles, CAST(floor(trip_time / 60) AS BIGINT)::DOUBLE AS trip_duration, base_passenger_fare
    FROM joined
    WHERE trip_miles < 50 AND NOT (CAST(trip_miles AS VARCHAR) ILIKE '%nan') AND trip_time < 10860
      AND base_passenger_fare > 0 AND base_passenger_fare < 150 AND NOT (CAST(base_passenger_fare AS VARCHAR) ILIKE '%nan')
)"""


def _bin(col: str) -> str:
    lo, hi = f"r.lo_{col}", f"r.hi_{col}"
    g = f"LEAST(CAST(floor(({col} - {lo}) * 20.0 / ({hi} - {lo})) AS INTEGER), 19)"
    w = f"(({hi} - {lo}) / 20)"
    return (
        f"CASE WHEN {col} < {lo} + CAST({g} AS DOUBLE) * {w} THEN {g} - 1 "
        f"WHEN {col} >= {lo} + CAST({g} + 1 AS DOUBLE) * {w} AND {g} < 19 THEN {g} + 1 ELSE {g} END"
    )


def _range(col: str) -> str:
    return (
        f"CASE WHEN MIN({col}) = MAX({col}) THEN MIN({col}) - 0.5 ELSE MIN({col}) END AS lo_{col}, "
        f"CASE WHEN MIN({col}) = MAX({col}) THEN MAX({col}) + 0.5 ELSE MAX({col}) END AS hi_{col}"
    )


PAIR_GRID_SQL = f"""WITH {_CLEANED_CTE},
r AS (SELECT {_range('trip_miles')}, {_range('trip_duration')}, {_range('base_passenger_fare')} FROM cleaned),
binned AS (
    SELECT Zone, {_bin('trip_miles')} AS bm, {_bin('trip_duration')} AS bd, {_bin('base_passenger_fare')} AS bf
    FROM cleaned, r WHERE Zone IS NOT NULL
),
cells AS (
    SELECT Zone, 'trip_miles' AS x_name, 'trip_duration' AS y_name, bm AS x_bin, bd AS y_bin FROM binned
    UNION ALL SELECT Zone, 'trip_miles', 'base_passenger_fare', bm, bf FROM binned
    UNION ALL SELECT Zone, 'trip_duration', 'base_passenger_fare', bd, bf FROM binned
)
SELECT Zone, x_name, y_name, CAST(x_bin AS INTEGER) AS x_bin, CAST(y_bin AS INTEGER) AS y_bin, COUNT(*)::BIGINT AS trips
FROM cells GROUP BY ALL"""

ZONE_DENSITY_SQL = f"""WITH {_CLEANED_CTE},
z AS (SELECT * FROM cleaned WHERE Zone IS NOT NULL),
total AS (SELECT COUNT(*)::DOUBLE AS n_all FROM z),
long AS (
    SELECT Zone, 'trip_miles' AS measure, trip_miles AS v FROM z
    UNION ALL SELECT Zone, 'trip_duration', trip_duration FROM z
    UNION ALL SELECT Zone, 'base_passenger_fare', base_passenger_fare FROM z
),
params AS (
    SELECT Zone, measure, COUNT(*) AS n, STDDEV_SAMP(v) AS s, MIN(v) AS vmin, MAX(v) AS vmax
    FROM long GROUP BY Zone, measure HAVING COUNT(*) >= 2 AND STDDEV_SAMP(v) > 0
),
bw AS (SELECT *, s * pow(n::DOUBLE, -0.2) AS h FROM params),
ends AS (SELECT *, vmin - 3 * h AS a, vmax + 3 * h AS b FROM bw),
grid AS (SELECT Zone, measure, h, CAST(g AS INTEGER) AS grid_index, a + CAST(g AS DOUBLE) * ((b - a) / 199) AS x FROM ends, range(200) r(g))
SELECT grid.Zone, grid.measure, grid.grid_index, grid.x,
       SUM(exp(-0.5 * ((grid.x - long.v) / grid.h) * ((grid.x - long.v) / grid.h))) / sqrt(2 * pi())
           / (ANY_VALUE(total.n_all) * ANY_VALUE(grid.h)) AS density
FROM grid JOIN long ON grid.Zone = long.Zone AND grid.measure = long.measure, total
GROUP BY grid.Zone, grid.measure, grid.grid_index, grid.x"""
