"""End-to-end runs that write tables: ingest, enrichment, profiles, cleaning, charts.

Each run writes under a folder of its own inside the session's shared
folder (``spark.checkpoint.dir``) and returns its main table read back from
storage.  The functions taking an explicit ``table`` path are the reusable
steps; the ``(spark, base_dir)`` functions run them on a table folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.functions import month_start
from ridepulse.operators import demand as D
from ridepulse.operators import distributions as H
from ridepulse.operators.cleaning import DEFAULT_RULES, CleaningRules, clean
from ridepulse.operators.cube import demand_cube
from ridepulse.operators.enrich import ENRICHED_COLUMNS, enrich_trips
from ridepulse.operators.validation import split_valid_trips
from ridepulse.operators.writes import read_table, replace_table, write_and_read, write_table
from ridepulse.plans.common import PERIOD_END, PERIOD_START, load_trips, load_zones
from ridepulse.plans.stats import daily_summary_run as _daily_summary
from ridepulse.sources import TRIP_FILES, read_trip_file, run_folder, table_path

# Canonical order of the trip columns in the combined table.
TRIP_COLUMNS = (
    "hvfhs_license_num", "dispatching_base_num", "originating_base_num", "request_datetime",
    "on_scene_datetime", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID",
    "trip_miles", "trip_time", "base_passenger_fare", "tolls", "bcf", "sales_tax",
    "congestion_surcharge", "airport_fee", "tips", "driver_pay", "shared_request_flag",
    "shared_match_flag", "access_a_ride_flag", "wav_request_flag", "wav_match_flag",
    "cbd_congestion_fee",
)


def _ingest_frame(df: DataFrame, columns: list[str], types: dict) -> DataFrame:
    cols = [
        (F.col(c) if c in df.columns else F.lit(None)).cast(types[c]).alias(c) for c in columns
    ]
    return df.select(*cols, month_start(F.col("request_datetime")).alias("month_start"))


def ingest_trip_files(spark: SparkSession, files: dict[str, str], table: str) -> DataFrame:
    """Load trip files into one table partitioned by file and request month.

    Every file is checked for the required columns and types before anything
    is written.  Columns are matched by name over the union of all files;
    a column a file lacks is null in its rows.  Loading a file again replaces
    all of its rows, in whatever month they were, and leaves the other files'
    rows alone.
    """
    frames = {name: read_trip_file(spark, path, name) for name, path in files.items()}
    combined = None
    for df in frames.values():
        combined = df.limit(0) if combined is None else combined.unionByName(df.limit(0), allowMissingColumns=True)
    types = {f.name: f.dataType for f in combined.schema.fields}
    known = [c for c in TRIP_COLUMNS if c in types]
    columns = known + [c for c in combined.columns if c not in known]
    for name, df in frames.items():
        # replaced as a whole, so months that a corrected file no longer has are gone
        write_table(_ingest_frame(df, columns, types), f"{table}/source_file={name}", ["month_start"], replace=True)
    # files loaded at other times may have other columns
    stored = spark.read.option("mergeSchema", True).parquet(table)
    stored = stored.withColumns({"source_file": F.col("source_file").cast("string"), "month_start": F.col("month_start").cast("date")})
    known = [c for c in TRIP_COLUMNS if c in stored.columns]
    extra = [c for c in stored.columns if c not in known and c not in ("source_file", "month_start")]
    return stored.select(*known, *extra, "source_file", "month_start")


def trip_file_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both monthly files reconciled by name and written as one trip table."""
    files = {name: table_path(base_dir, name) for name in TRIP_FILES}
    return ingest_trip_files(spark, files, run_folder(spark, "trip_file_ingest") + "/trips")


def write_enriched(trips: DataFrame, zones: DataFrame, name: str, folder: str) -> DataFrame:
    """Write the enriched trip table (calendar, duration, zone columns) as the view ``name``.

    It is partitioned by request date, so later reads of a few days skip the rest; a rerun
    replaces the whole table.
    """
    return replace_table(enrich_trips(trips, zones).select(*ENRICHED_COLUMNS), name, folder, ["date"])


def trip_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar features, whole-minute duration and pickup zone on every trip, written."""
    folder = run_folder(spark, "trip_enrichment")
    return write_enriched(load_trips(spark, base_dir), load_zones(spark, base_dir), "enriched_trips", folder)


PROFILES = (
    "daily", "hourly", "day_of_week", "monthly", "weekend_hourly", "weekday_hourly", "month_number", "borough",
)
PROFILE_DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def demand_profiles(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every demand count of the analysis as (profile, key, trips) rows.

    One scan counts trips per calendar date and hour; that table has one
    row per date and hour however many trips there are, and every time
    profile is a sum over it.  The borough profile counts per pickup id
    before joining the lookup (with its fan-out).
    """
    t = F.col("request_datetime")
    base = (
        trips.where(t.isNotNull())
        .groupBy(t.cast("date").alias("date"), F.hour(t).alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    d, h = F.col("date"), F.col("hour")
    weekend = F.weekday(d) >= 5
    keys = {
        "daily": d.cast("string"),
        "hourly": h.cast("string"),
        "day_of_week": F.element_at(F.array(*[F.lit(n) for n in PROFILE_DAY_NAMES]), F.weekday(d) + 1),
        "monthly": F.substring(F.trunc(d, "month").cast("string"), 1, 7),
        "weekend_hourly": F.when(weekend, h.cast("string")),
        "weekday_hourly": F.when(~weekend, h.cast("string")),
        "month_number": F.month(d).cast("string"),
    }
    entries = [F.struct(F.lit(p).alias("profile"), k.alias("key")) for p, k in keys.items()]
    times = (
        base.select(F.explode(F.array(*entries)).alias("e"), "n")
        .where(F.col("e.key").isNotNull())
        .groupBy(F.col("e.profile").alias("profile"), F.col("e.key").alias("key"))
        .agg(F.sum("n").cast("bigint").alias("trips"))
    )
    # every weekday name appears, zero when absent
    spark = trips.sparkSession
    names = spark.createDataFrame([("day_of_week", n) for n in PROFILE_DAY_NAMES], "profile string, key string")
    dow = names.join(times.where(F.col("profile") == "day_of_week"), ["profile", "key"], "left").select(
        "profile", "key", F.coalesce("trips", F.lit(0).cast("bigint")).alias("trips")
    )
    borough = D.zone_attribute_counts(trips, zones, "Borough").select(
        F.lit("borough").alias("profile"), F.col("Borough").alias("key"), "trips"
    )
    return times.where(F.col("profile") != "day_of_week").unionByName(dow).unionByName(borough)


def demand_profile_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every demand profile written as its own table (one folder per profile)."""
    folder = run_folder(spark, "demand_profile_run")
    profiles = demand_profiles(load_trips(spark, base_dir), load_zones(spark, base_dir))
    write_table(profiles, folder + "/counts")
    counts = read_table(spark, folder + "/counts", profiles)
    tables = [f"{folder}/{name}" for name in PROFILES]
    for name, table in zip(PROFILES, tables):
        write_table(counts.where(F.col("profile") == name).coalesce(1), table)
    return spark.read.schema(profiles.schema).parquet(*tables)


def daily_summary_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily-count summaries overall and for January and February."""
    return _daily_summary(spark, base_dir)


def clean_trip_tables(enriched: DataFrame, name: str, folder: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Write all trips once, by the first rule that they fail, and return the cleaned ones.

    The view ``name`` holds every trip with its ``reject_reason``, which is 'none' for cleaned
    trips.  It is partitioned by that and, if the input has a ``date``, by request date.
    """
    judged = enriched.withColumn("reject_reason", F.coalesce(rules.reject_reason(), F.lit("none")))
    table = replace_table(judged, name, folder, ["reject_reason", *(["date"] if "date" in enriched.columns else [])])
    return table.where("reject_reason = 'none'").select(*enriched.columns)


def outlier_cleaning_run(spark: SparkSession, base_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Enriched trips cleaned of distance, duration and fare outliers, with rejects kept."""
    folder = run_folder(spark, "outlier_cleaning_run")
    enriched = enrich_trips(load_trips(spark, base_dir), load_zones(spark, base_dir)).select(*ENRICHED_COLUMNS)
    return clean_trip_tables(enriched, "judged_trips", folder, rules)


def dashboard_demand_cube(spark: SparkSession, base_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """The table that answers every filter by month, day type, hour and borough, written and read back."""
    cleaned = clean(enrich_trips(load_trips(spark, base_dir), load_zones(spark, base_dir)), rules)
    return write_and_read(demand_cube(cleaned), run_folder(spark, "dashboard_demand_cube") + "/cube")


def trip_validation_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records with missing, impossible or contradictory values set aside and counted per file and rule."""
    trips = load_trips(spark, base_dir, source_column="source_file")
    table = run_folder(spark, "trip_validation_run") + "/trips"
    return split_valid_trips(trips, load_zones(spark, base_dir), PERIOD_START, PERIOD_END, table, TRIP_FILES)


def select_features(spark: SparkSession, base_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Day name, distance, duration, fare and zone of every cleaned trip: the input of the pair plot."""
    cleaned = clean(enrich_trips(load_trips(spark, base_dir), load_zones(spark, base_dir)), rules)
    return cleaned.select("day_of_week", "trip_miles", "trip_duration", "base_passenger_fare", "Zone")


def pair_plot_tables(cleaned: DataFrame, folder: str, bins: int = 20) -> DataFrame:
    """Write the scatter panels (binned pair counts) and diagonals (densities).

    Returns both as one long table: panel 'scatter' rows carry x_bin and
    y_bin with a count in ``value``; panel 'density' rows carry grid_index
    and x with the density in ``value``.
    """
    spark = cleaned.sparkSession
    grid = H.pair_grid(cleaned, "Zone", bins=bins)
    dens = H.zone_density(cleaned, "Zone")
    write_table(grid, folder + "/scatter")
    write_table(dens, folder + "/density")
    g = read_table(spark, folder + "/scatter", grid)
    d = read_table(spark, folder + "/density", dens)
    scatter = g.select(
        F.lit("scatter").alias("panel"), "Zone", "x_name", "y_name", "x_bin", "y_bin",
        F.lit(None).cast("int").alias("grid_index"), F.lit(None).cast("double").alias("x"),
        F.col("trips").cast("double").alias("value"),
    )
    diag = d.select(
        F.lit("density").alias("panel"), "Zone", F.col("measure").alias("x_name"), F.col("measure").alias("y_name"),
        F.lit(None).cast("int").alias("x_bin"), F.lit(None).cast("int").alias("y_bin"),
        "grid_index", "x", F.col("density").alias("value"),
    )
    return scatter.unionByName(diag)


def pair_plot_run(spark: SparkSession, base_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Distance, duration and fare of cleaned trips compared per pickup zone.

    The cleaned zone and measure columns are written once; the scatter
    panels and the densities are both computed from that narrow table, so
    the trips are cleaned and joined a single time.
    """
    folder = run_folder(spark, "pair_plot_run")
    cleaned = clean(enrich_trips(load_trips(spark, base_dir), load_zones(spark, base_dir)), rules)
    narrow = cleaned.select("Zone", *H.PAIR_MEASURES)
    write_table(narrow, folder + "/input")
    return pair_plot_tables(read_table(spark, folder + "/input", narrow), folder)
