"""Jobs whose result plain SQL can state agree with that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from ridepulse.plans import (
    analysis,
    analysis_sql,
    demand,
    demand_sql,
    distributions,
    distributions_sql,
    fleet,
    fleet_sql,
    quality,
    quality_sql,
    runs,
    runs_sql,
    stats,
    stats_sql,
    streams,
    weather,
    weather_sql,
)
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (quality.trip_schema_drift, quality_sql.TRIP_SCHEMA_DRIFT_SQL),
    (quality.repeated_trip_report, quality_sql.REPEATED_TRIP_REPORT_SQL),
    (quality.trip_dedup, quality_sql.TRIP_DEDUP_SQL),
    (quality.unmatched_locations, quality_sql.UNMATCHED_LOCATIONS_SQL),
    (quality.zone_lookup_conflicts, quality_sql.ZONE_LOOKUP_CONFLICTS_SQL),
    (quality.zone_lookup_load, quality_sql.ZONE_LOOKUP_LOAD_SQL),
    (quality.weather_latest, quality_sql.WEATHER_LATEST_SQL),
    (stats.daily_demand_summary, stats_sql.DAILY_DEMAND_SUMMARY_SQL),
    (stats.daily_demand_summary_by_month, stats_sql.DAILY_DEMAND_SUMMARY_BY_MONTH_SQL),
    (stats.daily_summary_run, stats_sql.DAILY_SUMMARY_RUN_SQL),
    (stats.tail_quantiles, stats_sql.TAIL_QUANTILES_SQL),
    (stats.staged_quantiles, stats_sql.STAGED_QUANTILES_SQL),
    (stats.cleaning_stage_report, stats_sql.CLEANING_STAGE_REPORT_SQL),
    (stats.trip_preview, stats_sql.TRIP_PREVIEW_SQL),
    (stats.clean_trip_profile_by_borough, stats_sql.CLEAN_TRIP_PROFILE_BY_BOROUGH_SQL),
    (stats.column_profile, stats_sql.COLUMN_PROFILE_SQL),
    (distributions.value_histograms, distributions_sql.VALUE_HISTOGRAMS_SQL),
    (distributions.frequency_histograms, distributions_sql.FREQUENCY_HISTOGRAMS_SQL),
    (distributions.distribution_chart_run, distributions_sql.DISTRIBUTION_CHART_RUN_SQL),
    (distributions.pair_grid, distributions_sql.PAIR_GRID_SQL),
    (distributions.zone_density, distributions_sql.ZONE_DENSITY_SQL),
    (weather.borough_hourly_weather_demand, weather_sql.BOROUGH_HOURLY_WEATHER_DEMAND_SQL),
    (weather.demand_feature_build, weather_sql.DEMAND_FEATURE_BUILD_SQL),
    (weather.borough_weather_elasticity, weather_sql.BOROUGH_WEATHER_ELASTICITY_SQL),
    (demand.zone_hourly_speed, demand_sql.ZONE_HOURLY_SPEED_SQL),
    (demand.pickup_wait_profile, demand_sql.PICKUP_WAIT_PROFILE_SQL),
    (fleet.trips_under_way, fleet_sql.TRIPS_UNDER_WAY_SQL),
    (fleet.zone_vehicle_balance, fleet_sql.ZONE_VEHICLE_BALANCE_SQL),
    (analysis.zone_demand_anomalies, analysis_sql.ZONE_DEMAND_ANOMALIES_SQL),
    (analysis.seasonal_naive_forecast, analysis_sql.SEASONAL_NAIVE_FORECAST_SQL),
    (analysis.forecast_backtest, analysis_sql.FORECAST_BACKTEST_SQL),
    (analysis.demand_feature_correlation, analysis_sql.DEMAND_FEATURE_CORRELATION_SQL),
    (runs.select_features, runs_sql.SELECT_FEATURES_SQL),
    (runs.dashboard_demand_cube, runs_sql.DASHBOARD_DEMAND_CUBE_SQL),
    (runs.trip_validation_run, runs_sql.TRIP_VALIDATION_RUN_SQL),
    (runs.trip_enrichment, runs_sql.TRIP_ENRICHMENT_SQL),
    (runs.outlier_cleaning_run, runs_sql.OUTLIER_CLEANING_RUN_SQL),
    (runs.demand_profile_run, runs_sql.DEMAND_PROFILE_RUN_SQL),
    (runs.trip_file_ingest, runs_sql.TRIP_FILE_INGEST_SQL),
    (streams.stream_trip_ingest, runs_sql.STREAM_TRIP_INGEST_SQL),
    (streams.stream_zone_hourly_demand, runs_sql.STREAM_ZONE_HOURLY_DEMAND_SQL),
    (streams.stream_borough_totals, runs_sql.STREAM_BOROUGH_TOTALS_SQL),
    (streams.stream_trip_dedup, runs_sql.STREAM_TRIP_DEDUP_SQL),
    (streams.stream_weather_upsert, runs_sql.STREAM_WEATHER_UPSERT_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), duckdb_rows(base, sql))
