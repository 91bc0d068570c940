"""Jobs that read the raw inputs: profiles, previews, scans and data-quality reports."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import profiling, quality
from tripmart.operators.schema import ColumnSpec, apply_column_defaults, conform_schema, stamp_ingest_time
from tripmart.operators.keys import with_file_row_ids
from tripmart.operators.trips import filter_trips, normalize_trips, split_timestamps
from tripmart.plans.star import Clock, combined_trips as _combined, star_dimensions
from tripmart.session import new_work_dir, now
from tripmart.sources.snapshots import Tables
from tripmart.sources.tables import INPUT_TABLES, read_table, read_trip_files, table_path


def _inputs(spark: SparkSession, source_dir: str, names=INPUT_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, source_dir, name) for name in names}


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shape, types, NULL and valid-format percentages of every column of the five inputs."""
    return profiling.profile_tables(_inputs(spark, source_dir)).select(*profiling.PROFILE_COLUMNS)


def update_profile(tables: Tables, name: str, path: str, validators: Mapping[str, profiling.Validator] | None = None) -> DataFrame:
    """The profile of the Parquet table at ``path``, reading only files that are new or changed since the last call.

    The summaries of all files are kept in ``tables`` as ``profiles/<name>``; those of removed files go.
    """
    spark, stored, same = tables.spark, f"profiles/{name}", ["file_path", "modified"]
    there = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file_path"), F.col("modificationTime").alias("modified"))
    known = tables.read(stored) if tables.exists(stored) else None
    new = there if known is None else there.join(known, same, "left_anti")
    files = new.collect()
    if files:
        rows = spark.read.schema(spark.read.parquet(path).schema).parquet(*[f.file_path for f in files])
        summaries = profiling.file_summaries(rows, spark.createDataFrame(files, there.schema), validators)
    else:
        summaries = known.limit(0)
    if known is not None:
        summaries = known.join(there, same, "left_semi").unionByName(summaries)
    with tables.load() as load:
        load.replace(summaries, stored)
    return profiling.merged_profile(tables.read(stored), name)


def stored_profile(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The profile of every input with estimates of distinct values, kept up to date from summaries per file.

    ``root``, the folder of the summaries, defaults to a fresh one under the checkpoint root."""
    tables = Tables(spark, root or new_work_dir(spark, "profiles"))
    return reduce(DataFrame.unionByName, [
        update_profile(tables, name, table_path(source_dir, name), profiling.DEFAULT_VALIDATORS.get(name)) for name in INPUT_TABLES
    ])


def profile_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count, column count and each column's position and type, per input."""
    return profiling.profile_tables(_inputs(spark, source_dir), {}).select(
        "table_name", "column_name", "ordinal", "data_type", "row_count", "column_count"
    )


def profile_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percentage of NULL cells per column of every input."""
    return profiling.profile_tables(_inputs(spark, source_dir), {}).select("table_name", "column_name", "null_pct")


def profile_valid_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percentage of bike rows with a valid purchase date."""
    bike = read_table(spark, source_dir, "bike").select("purchase_date")
    return profiling.profile_table(bike, "bike", {"purchase_date": profiling.valid_date}).select(
        "table_name", "column_name", "valid_pct"
    )


def profile_valid_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percentage of trip rows whose start and stop texts have the expected layout."""
    check = {"starttime": profiling.valid_layout_timestamp, "stoptime": profiling.valid_layout_timestamp}
    tables = {name: df.select("starttime", "stoptime") for name, df in read_trip_files(spark, source_dir).items()}
    return profiling.profile_tables(tables, {n: check for n in tables}).select("table_name", "column_name", "valid_pct")


def preview(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of trips_2020, in no defined order."""
    return profiling.preview(read_table(spark, source_dir, "trips_2020"), n)


def filter_trips_2020(spark: SparkSession, source_dir: str) -> DataFrame:
    """trips_2020 rows by subscribers that lasted more than 500 seconds."""
    return filter_trips(read_table(spark, source_dir, "trips_2020"))


def combined_trips(spark: SparkSession, source_dir: str, clock: Clock = now) -> DataFrame:
    """Qualifying rows of both trip files, each stamped, repeats within a file collapsed."""
    return _combined(spark, source_dir, clock)


def normalize_trips_2020(spark: SparkSession, source_dir: str) -> DataFrame:
    """trips_2020 with a strict integer duration and natural-key column names."""
    return normalize_trips(read_table(spark, source_dir, "trips_2020"))


def split_timestamps_2020(spark: SparkSession, source_dir: str) -> DataFrame:
    """trips_2020 start and stop texts split into dates and hhmm minute codes."""
    return split_timestamps(read_table(spark, source_dir, "trips_2020")).select(
        "starttime", "stoptime", "start_date", "start_time", "stop_date", "stop_time"
    )


def stamp_ingest_time_2019(spark: SparkSession, source_dir: str, load_time: datetime | None = None) -> DataFrame:
    """trips_2019 with one load timestamp on every row."""
    return stamp_ingest_time(read_table(spark, source_dir, "trips_2019"), load_time or now())


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every trips_2020 row with a dense, repeatable ``row_id``, ids appended last."""
    trips = read_table(spark, source_dir, "trips_2020")
    numbered = with_file_row_ids(trips, "row_id")
    return numbered.select(*trips.columns, "row_id")


# The bike table's load spec: two columns filled by defaults when omitted.
BIKE_LOAD_SPEC = (
    ColumnSpec("bike_id", "bigint"),
    ColumnSpec("type", "string"),
    ColumnSpec("model", "string"),
    ColumnSpec("purchase_date", "date"),
    ColumnSpec("created_at", "timestamp_ntz", default="load_time"),
    ColumnSpec("row_uuid", "string", default="uuid"),
)

# The station dimension's declared columns, matched by name.
STATION_TARGET_SPEC = (
    ColumnSpec("station_nk", "int"),
    ColumnSpec("station_name", "string", max_length=255),
    ColumnSpec("latitude", "double"),
    ColumnSpec("longitude", "double"),
)


def column_defaults(spark: SparkSession, source_dir: str, clock: Clock = now) -> DataFrame:
    """The bike rows with the load time and a random UUID filled into omitted columns."""
    bike = read_table(spark, source_dir, "bike").select("bike_id", "type", "model", "purchase_date")
    return apply_column_defaults(bike, BIKE_LOAD_SPEC, clock())


def conform_station(spark: SparkSession, source_dir: str) -> DataFrame:
    """The station table converted to the station dimension's declared types, or an error."""
    station = read_table(spark, source_dir, "station").withColumnRenamed("station_id", "station_nk")
    return conform_schema(station, STATION_TARGET_SPEC)


def scan_filtered(spark: SparkSession, source_dir: str, table: str = "bike", column: str = "type",
                  value: object = "classic") -> DataFrame:
    """Rows where ``column`` equals the literal ``value``; the filter reaches the scan."""
    return read_table(spark, source_dir, table).where(F.col(column) == F.lit(value))


def scan_columns(spark: SparkSession, source_dir: str, table: str = "station",
                 columns: tuple[str, ...] = ("station_name", "station_id")) -> DataFrame:
    """The listed columns in the listed order; only they are read."""
    return read_table(spark, source_dir, table).select(*columns)


def quarantine_bad_trips(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write every broken rule of every raw trip row to a quarantine table and return it.

    ``target``, the folder of the table, defaults to a fresh one under the checkpoint root."""
    tables = Tables(spark, target or new_work_dir(spark, "quarantine"))
    with tables.load() as load:
        load.replace(quality.quarantine_bad_trips(read_trip_files(spark, source_dir)), "quarantine_trips")
    return tables.read("quarantine_trips")


def duplicate_trip_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row contents delivered more than once within one trip file, with copies."""
    return quality.duplicate_trip_report(read_trip_files(spark, source_dir))


def cross_file_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip records present in both yearly files, with their copies in each."""
    files = read_trip_files(spark, source_dir)
    return quality.cross_file_repeats(files["trips_2019"], files["trips_2020"])


def duration_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip rows whose stated duration differs from stop minus start by over a minute."""
    return quality.duration_mismatch(read_trip_files(spark, source_dir))


def late_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip rows per file and start month whose start year is not the file's year."""
    return quality.late_rows_report(read_trip_files(spark, source_dir))


def user_type_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trip rows per file, month and user-type text, and their share of the month."""
    return quality.user_type_share(read_trip_files(spark, source_dir))


def station_name_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station names in trip rows that differ from the station table's name."""
    return quality.station_name_drift(read_table(spark, source_dir, "station"), read_trip_files(spark, source_dir))


def station_coordinate_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations with missing, zero or impossible coordinates and the trip rows touching them."""
    return quality.station_coordinate_check(
        read_table(spark, source_dir, "station"), read_trip_files(spark, source_dir)
    )


def bike_relocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consecutive trips of a bike that start where the previous one did not end."""
    return quality.bike_relocations(read_trip_files(spark, source_dir))


def unmatched_keys_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fact key, combined trips with no readable value, no match, or a match."""
    dims = star_dimensions(spark, source_dir)
    return quality.unmatched_keys_report(_combined(spark, source_dir), dims)
