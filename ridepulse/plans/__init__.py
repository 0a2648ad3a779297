"""Ready-made jobs: each takes a session and the folder holding the tables.

The folder holds ``trips_jan.parquet``, ``trips_feb.parquet``,
``zone_lookup.parquet`` and ``weather_hourly.parquet``.  Each job returns a
DataFrame; the ``*_run`` and ``stream_*`` jobs also write tables under the
session's shared folder.
"""
