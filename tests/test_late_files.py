"""Late files, near-equal records and quoted CSV values must not cost data."""

import datetime as dt
import os
import time

import pandas as pd

from ridepulse.sources.lookup import read_zone_lookup
from ridepulse.streaming.jobs import append_to_table, drop_repeated_records, run_to_end
from ridepulse.streaming.sources import table_stream


def test_file_dated_a_month_before_the_newest_is_read(spark, tmp_path):
    folder = tmp_path / "trips.parquet"

    def land(value, age_days):
        before = set(folder.glob("*.parquet"))
        spark.range(value, value + 1).coalesce(1).write.mode("append").parquet(str(folder))
        then = time.time() - age_days * 86400
        for file in set(folder.glob("*.parquet")) - before:
            os.utime(file, (then, then))

    def ingest():
        stream = table_stream(spark, str(tmp_path), "trips")
        run_to_end(append_to_table(stream, str(tmp_path / "table"), str(tmp_path / "checkpoint")))
        return sorted(r.id for r in spark.read.parquet(str(tmp_path / "table")).collect())

    land(1, 0)
    assert ingest() == [1]
    land(2, 30)
    assert ingest() == [1, 2]


def test_records_a_microsecond_apart_both_stay(spark):
    t = dt.datetime(2024, 1, 1, 0, 0, 0, 1)
    rows = [(t, 1.0), (t + dt.timedelta(microseconds=1), 1.0), (t, 1.0)]
    for kind in ("timestamp", "timestamp_ntz"):
        assert drop_repeated_records(spark.createDataFrame(rows, f"at {kind}, miles double")).count() == 2


def test_quoted_csv_values_read_as_pandas_reads_them(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text(
        'LocationID,Borough,Zone,service_zone\n1,East,"The ""Hub"" East, Dock",A\n2,West,"two\nlines",B\n3,N/A,back\\slash,"C"\n'
    )
    expected = pd.read_csv(path)
    found = read_zone_lookup(spark, str(path)).orderBy("LocationID").toPandas()
    assert found.Zone.tolist() == expected.Zone.tolist()
    assert found.Borough.isna().tolist() == expected.Borough.isna().tolist()
