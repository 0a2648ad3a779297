"""Reruns leave no old rows behind, and late weather fetches change nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridepulse.operators.cleaning import CleaningRules
from ridepulse.operators.weather import update_weather_table
from ridepulse.operators.writes import replace_table
from ridepulse.plans import runs
from ridepulse.plans.streams import update_weather_from_stream

TRIP = "request_datetime timestamp_ntz, PULocationID long, trip_miles double, trip_time long, base_passenger_fare double"
WEATHER = "station_id long, observed_at timestamp_ntz, retrieved_at timestamp_ntz, temperature_c double"


def trip(month, miles=1.0):
    return (dt.datetime(2024, month, 5), 7, miles, 600, 12.0)


def test_corrected_file_without_a_month_leaves_no_old_rows(spark, tmp_path):
    def file(name, months):
        spark.createDataFrame([trip(m) for m in months], TRIP).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    table = str(tmp_path / "trips")
    runs.ingest_trip_files(spark, {"a": file("a1", [1, 2]), "b": file("b1", [1])}, table)
    again = runs.ingest_trip_files(spark, {"a": file("a2", [2])}, table)
    found = sorted((r.source_file, r.month_start.month) for r in again.collect())
    assert found == [("a", 2), ("b", 1)]


def test_cleaning_again_with_other_limits_splits_the_input_anew(spark, tmp_path):
    rows = spark.createDataFrame([trip(1, 5.0), trip(2, 20.0)], TRIP)
    rows = rows.withColumn("date", F.to_date("request_datetime")).withColumn("trip_duration", F.lit(10))
    for limit, expected in ((50.0, (2, 0)), (10.0, (1, 1)), (50.0, (2, 0))):
        kept = runs.clean_trip_tables(rows, "cleaned_again", str(tmp_path), CleaningRules(max_miles=limit))
        assert (kept.count(), spark.table("cleaned_again").where("reject_reason != 'none'").count()) == expected


def test_unfinished_write_is_not_seen(spark, tmp_path):
    assert replace_table(spark.range(3), "numbers", str(tmp_path)).count() == 3
    broken = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error("stopped")).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        replace_table(broken, "numbers", str(tmp_path))
    assert spark.table("numbers").count() == 3


def fetch(spark, day, fetched, degrees):
    rows = [(1, day and dt.datetime(2024, 1, day), dt.datetime(2024, 3, fetched), degrees)]
    return spark.createDataFrame(rows, WEATHER)


def test_weather_table_keeps_the_newest_fetch(spark, tmp_path):
    table = str(tmp_path / "weather")
    batches = [fetch(spark, 1, 5, 5.0), fetch(spark, 1, 4, 4.0), fetch(spark, None, 1, 1.0), fetch(spark, 1, 5, 5.0).limit(0)]
    for batch in batches:
        update_weather_table(batch, table)
    assert sorted(r.temperature_c for r in spark.read.parquet(table).collect()) == [1.0, 5.0]
    update_weather_table(fetch(spark, 1, 6, None), table)
    assert {r.temperature_c for r in spark.read.parquet(table).collect()} == {1.0, None}


def test_weather_stream_resumes_and_ignores_an_older_fetch(spark, tmp_path):
    landing, folder = str(tmp_path), str(tmp_path / "run")
    for batch, expected in ((fetch(spark, 1, 5, 5.0), [5.0]), (fetch(spark, 1, 4, 4.0), [5.0]), (fetch(spark, 1, 6, 6.0), [6.0])):
        batch.write.mode("append").parquet(f"{landing}/weather_hourly.parquet")
        found = update_weather_from_stream(spark, landing, folder)
        assert [r.temperature_c for r in found.collect()] == expected
