"""Plan properties: pushdown, pruning, broadcast joins, no Python in hot paths,
and results independent of partitioning and session time zone."""

from __future__ import annotations

import contextlib
import io

import pytest

from ridepulse.plans import demand, distributions, quality, runs, stats
from tests.compare import assert_same_rows


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "job",
    [
        demand.borough_hourly_day_type_demand, demand.daily_demand, demand.zone_hourly_series,
        demand.peak_hours, stats.tail_quantiles, stats.cleaning_stage_report, stats.column_profile,
        distributions.value_histograms, quality.trip_dedup, quality.weather_latest,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_in_plan(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_zone_join_is_broadcast_and_pruned(spark, sf001):
    text = plan_text(demand.borough_hourly_day_type_demand(spark, sf001))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "ReadSchema: struct<request_datetime:timestamp_ntz,PULocationID:bigint>" in text


def test_cleaning_rules_reach_the_scan(spark, sf001):
    text = plan_text(stats.staged_quantiles(spark, sf001))
    assert "ReadSchema: struct<trip_miles:double,trip_time:bigint,base_passenger_fare:double>" in text
    period = plan_text(demand.day_type_hourly_mean(spark, sf001))
    assert "GreaterThanOrEqual(request_datetime,2024-01-01T00:00)" in period


def test_cleaning_limits_are_pushed_to_parquet(spark, sf001):
    text = plan_text(runs.select_features(spark, sf001))
    for limit in ("LessThan(trip_miles,50.0)", "LessThan(trip_time,10860)", "LessThan(base_passenger_fare,150.0)"):
        assert limit in text


def test_results_do_not_depend_on_partitions_or_time_zone(spark, odd):
    base = demand.hourly_demand(spark, odd).toPandas()
    prev_parts = spark.conf.get("spark.sql.shuffle.partitions")
    prev_zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert_same_rows(demand.hourly_demand(spark, odd), base)
        assert_same_rows(demand.daily_demand(spark, odd), _restore(spark, prev_parts, prev_zone, demand.daily_demand, odd))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", prev_parts)
        spark.conf.set("spark.sql.session.timeZone", prev_zone)


def _restore(spark, parts, zone, job, base):
    cur_parts = spark.conf.get("spark.sql.shuffle.partitions")
    cur_zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        return job(spark, base).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", cur_parts)
        spark.conf.set("spark.sql.session.timeZone", cur_zone)


def test_histogram_counts_cover_every_value(spark, odd):
    from ridepulse.operators.cleaning import after_distance, clean
    from ridepulse.plans.common import load_trips

    rows = distributions.value_histograms(spark, odd).collect()
    totals = {}
    for r in rows:
        totals.setdefault((r.stage, r.measure), []).append(r.n)
    assert all(len(v) == 50 for v in totals.values())
    trips = load_trips(spark, odd)
    assert sum(totals[("clean", "base_passenger_fare")]) == clean(trips).count()
    assert sum(totals[("distance", "trip_miles")]) == after_distance(trips).count()


def test_large_dimension_is_not_broadcast(spark):
    from ridepulse.operators.joins import small_side

    facts = spark.range(1000).withColumnRenamed("id", "k")
    dim = spark.range(50).withColumnRenamed("id", "k")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan_text(facts.join(small_side(dim, max_rows=100), "k"))
        assert "BroadcastHashJoin" not in plan_text(facts.join(small_side(dim, max_rows=10), "k"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_group_size_histograms_do_not_read_the_trips_again(spark, sf001):
    files = distributions.frequency_histograms(spark, sf001).inputFiles()
    assert files and not any("trips_" in f for f in files)
