"""From raw trip extracts to the trip fact and the per-bike usage fact.

The trip fact is one lazy plan: filter each file (pushed into the scan),
parse text keys and times, look up five dimensions for eight keys, project
eleven columns, and remove trips that a file repeats. Small dimensions are broadcast,
so the only shuffle before any report is the de-duplication, of narrow rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.parsing import epoch_micros, int32_from_text, local_timestamp_from_text, minute_code
from tripmart.operators.dimensions import (
    CALENDAR_DAYS,
    CLOCK_MINUTES,
    Dimension,
    build_loaded_dimensions,
    date_dimension,
    lookup,
    lookup_as_of,
    time_dimension,
)
from tripmart.operators.keys import with_dense_ids
from tripmart.operators.schema import stamp_ingest_time, timestamp_literal
from tripmart.sources.tables import TRIP_COLUMNS, align_trip_columns

# The rider category and the duration bound that qualify a trip for the fact.
QUALIFYING_USER_TYPE = "Subscriber"
MIN_DURATION_SECONDS = 500

# Renames that turn raw trip columns into natural-key names.
NATURAL_KEY_RENAMES = {
    "start_station_id": "start_station_nk",
    "end_station_id": "end_station_nk",
    "bikeid": "bike_nk",
    "usertype": "user_type_name",
}

# The eleven measure and key columns of the trip fact, in table order.
FACT_COLUMNS = (
    "trip_duration",
    "start_date",
    "start_time",
    "stop_date",
    "stop_time",
    "start_station_id",
    "end_station_id",
    "bike_id",
    "user_type_id",
    "year",
    "month",
)


def filter_trips(
    df: DataFrame, user_type: str = QUALIFYING_USER_TYPE, min_duration: int = MIN_DURATION_SECONDS,
    strict: bool = False,
) -> DataFrame:
    """Rows whose usertype equals ``user_type`` exactly and whose duration text
    reads as a 32-bit integer strictly above ``min_duration``.

    By default an unreadable or NULL duration drops the row and nothing
    raises. With ``strict`` the job fails on the first present duration of
    a matching row that is not such an integer, for loads that must not
    lose rows silently.
    """
    duration = int32_from_text("tripduration")
    if strict:
        matching = F.coalesce(F.col("usertype") == F.lit(user_type), F.lit(False))
        readable = ~matching | duration.isNotNull() | F.col("tripduration").isNull()
        duration = F.when(
            F.assert_true(readable, F.concat(F.lit("unreadable trip duration: "), F.col("tripduration"))).isNull(),
            duration,
        )
    return df.where((F.col("usertype") == F.lit(user_type)) & (duration > F.lit(min_duration)))


def combine_trips(stamped: Sequence[DataFrame], **filter_args) -> DataFrame:
    """Distinct union of filtered, stamped trip files over 18 columns plus ``created_at``.

    Files lacking ``postal_code`` get NULL. A row found in two files survives
    twice, while repeats within a file collapse. Partial aggregation removes
    repeats before the shuffle.
    """
    return _tagged_trips(stamped, **filter_args).distinct().drop("__tm_file")


def _tagged_trips(stamped: Sequence[DataFrame], **filter_args) -> DataFrame:
    """Qualifying rows of all files in one layout, repeats included, with the number of their file."""
    parts = [
        _with_trip_layout(filter_trips(df, **filter_args)).withColumn("__tm_file", F.lit(i)) for i, df in enumerate(stamped)
    ]
    return reduce(DataFrame.unionByName, parts)


def _with_trip_layout(df: DataFrame) -> DataFrame:
    """The 18 trip columns in file order, then ``created_at`` (NULL if unstamped)."""
    stamp = F.col("created_at") if "created_at" in df.columns else F.lit(None).cast("timestamp_ntz")
    return align_trip_columns(df.withColumn("__tm_stamp", stamp), keep=("__tm_stamp",)).withColumnRenamed(
        "__tm_stamp", "created_at"
    )


def normalize_trips(df: DataFrame) -> DataFrame:
    """Duration as a strict 32-bit integer (NULL if unreadable) and key columns
    renamed to natural-key names; every other column is kept as it is."""
    cols = []
    for c in df.columns:
        if c == "tripduration":
            cols.append(int32_from_text(c).alias("trip_duration"))
        else:
            cols.append(F.col(c).alias(NATURAL_KEY_RENAMES.get(c, c)))
    return df.select(*cols)


def split_timestamps(df: DataFrame) -> DataFrame:
    """Add start/stop calendar dates and hhmm minute codes parsed from the raw texts.

    Times are read zone-free, so a daylight-saving gap hour stays as
    written; seconds and fractions are cut. Unreadable text gives NULL.
    """
    start = local_timestamp_from_text("starttime")
    stop = local_timestamp_from_text("stoptime")
    return df.withColumns(
        {
            "start_date": start.cast("date"),
            "start_time": minute_code(start),
            "stop_date": stop.cast("date"),
            "stop_time": minute_code(stop),
        }
    )


def lookup_dates(df: DataFrame, dates: DataFrame, columns: Sequence[str] = ("start_date", "stop_date")) -> DataFrame:
    """Replace each date column by the calendar's ``date_id`` (yyyymmdd).

    A date outside the calendar, or NULL, gives NULL. The calendar is a
    fixed, bounded table and is broadcast."""
    for c in columns:
        df = df.withColumnRenamed(c, f"__tm_{c}")
        df = lookup(df, F.col(f"__tm_{c}"), dates, "date_actual", "date_id", c, CALENDAR_DAYS).drop(f"__tm_{c}")
    return df


def lookup_times(df: DataFrame, times: DataFrame, columns: Sequence[str] = ("start_time", "stop_time")) -> DataFrame:
    """Replace each hhmm code by the clock's ``time_id``; codes with no clock row give NULL."""
    for c in columns:
        df = df.withColumnRenamed(c, f"__tm_{c}")
        df = lookup(df, F.col(f"__tm_{c}"), times, "time_id", "time_id", c, CLOCK_MINUTES).drop(f"__tm_{c}")
    return df


def lookup_stations(df: DataFrame, stations: Dimension, roles: Sequence[str] = ("start", "end")) -> DataFrame:
    """Add ``start_station_id`` and ``end_station_id`` from the one station
    dimension in two roles, matching the trimmed integer text of the
    ``*_station_nk`` columns to ``station_nk``.

    From a dated dimension both roles get the row that was valid on ``start_date``, with its name."""
    for role in roles:
        if stations.dated:
            columns = {"station_id": f"{role}_station_id", "station_name": f"{role}_station_name"}
            df = lookup_as_of(
                df.drop(f"{role}_station_name"), int32_from_text(f"{role}_station_nk"), F.col("start_date"), stations.frame,
                "station_nk", columns, stations.rows,
            )
            continue
        df = lookup(
            df, int32_from_text(f"{role}_station_nk"), stations.frame, "station_nk", "station_id",
            f"{role}_station_id", stations.rows,
        )
    return df


def lookup_bike(df: DataFrame, bikes: Dimension, key: str = "bike_nk") -> DataFrame:
    """Add ``bike_id`` by matching the trimmed integer text of ``key`` to ``bike_nk``."""
    return lookup(df, int32_from_text(key), bikes.frame, "bike_nk", "bike_id", "bike_id", bikes.rows)


def lookup_user_type(df: DataFrame, user_types: Dimension, key: str = "user_type_name") -> DataFrame:
    """Add ``user_type_id`` by exact name match; a repeated name repeats the trip."""
    return lookup(df, F.col(key), user_types.frame, "user_type_name", "user_type_id", "user_type_id", user_types.rows)


def project_fact(df: DataFrame) -> DataFrame:
    """Keep exactly the eleven fact columns, in table order."""
    return df.select(*FACT_COLUMNS)


@dataclass(frozen=True)
class StarDimensions:
    """The five dimensions a trip fact looks up."""

    user_type: Dimension
    station: Dimension
    bike: Dimension
    dates: DataFrame
    times: DataFrame


def build_dimensions(
    spark: SparkSession,
    user_type: DataFrame,
    station: DataFrame,
    bike: DataFrame,
    load_time: datetime | None = None,
    dates: DataFrame | None = None,
    times: DataFrame | None = None,
) -> StarDimensions:
    """Build (and validate, in one job) the three loaded dimensions; generate the calendar and clock."""
    loaded = build_loaded_dimensions({"user_type": user_type, "station": station, "bike": bike}, load_time)
    return StarDimensions(
        loaded["user_type"],
        loaded["station"],
        loaded["bike"],
        dates if dates is not None else date_dimension(spark),
        times if times is not None else time_dimension(spark),
    )


def looked_up_trips(trips: DataFrame, dims: StarDimensions, columns: Sequence[str] = FACT_COLUMNS) -> DataFrame:
    """Normalize, split times and attach the dimension ids among ``columns``, keeping every row.

    The user type is always looked up, since a repeated name repeats the trip.
    """
    df = split_timestamps(normalize_trips(trips))
    df = lookup_dates(df, dims.dates, [c for c in ("start_date", "stop_date") if c in columns])
    df = lookup_times(df, dims.times, [c for c in ("start_time", "stop_time") if c in columns])
    df = lookup_stations(df, dims.station, [r for r in ("start", "end") if f"{r}_station_id" in columns])
    df = lookup_user_type(df, dims.user_type)
    return lookup_bike(df, dims.bike) if "bike_id" in columns else df


def trip_fact_rows(combined: DataFrame, dims: StarDimensions, columns: Sequence[str] = FACT_COLUMNS) -> DataFrame:
    """The fact columns, or only the listed ones, for each combined trip (no ids, no stamp)."""
    return looked_up_trips(combined, dims, columns).select(*columns)


def row_digest(columns: Sequence[str]) -> dict[str, Column]:
    """Two 64-bit hashes that together tell rows apart, also where only the places of NULLs differ."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in columns])
    values = [F.col(c) for c in columns]
    return {"__tm_digest_a": F.xxhash64(nulls, *values), "__tm_digest_b": F.xxhash64(F.lit(1), *values, nulls)}


def unique_trip_facts(
    stamped: Sequence[DataFrame], dims: StarDimensions, columns: Sequence[str] = FACT_COLUMNS, **filter_args
) -> DataFrame:
    """The rows of ``trip_fact_rows(combine_trips(stamped), dims, columns)``, for a fraction of the shuffled bytes.

    A trip's 18 texts are reduced to a 128-bit digest and its keys are looked up before
    repeats are removed, so only the digest and the wanted columns are shuffled. The digest
    covers the whole row: distinct trips stay apart even if all wanted columns agree.
    """
    rows = _tagged_trips(stamped, **filter_args)
    digest = row_digest(rows.columns)
    kept = dict.fromkeys([*columns, "user_type_id"])
    return looked_up_trips(rows.withColumns(digest), dims, columns).select(*kept, *digest).distinct().select(*columns)


def changed_trip_facts(
    previous: DataFrame, delivered: DataFrame, dims: StarDimensions, **filter_args
) -> DataFrame:
    """The rows of ``unique_trip_facts`` for the trips that only one of two deliveries of a file holds.

    ``change`` is 1 for a trip that came and -1 for one that went. Trips are compared by
    all their columns but the load time, side by side, so both deliveries are shuffled once.
    """
    rows = _tagged_trips([align_trip_columns(df) for df in (previous, delivered)], **filter_args)
    digest = row_digest(TRIP_COLUMNS)
    facts = looked_up_trips(rows.withColumns(digest), dims).groupBy(*FACT_COLUMNS, *digest)
    found = facts.agg(F.min("__tm_file").alias("__tm_first"), F.max("__tm_file").alias("__tm_last"))
    return found.where("__tm_first = __tm_last").select(*FACT_COLUMNS, (2 * F.col("__tm_last") - 1).alias("change"))


#: The columns that tell and make up the newer layout of trip files, which has ride ids but neither duration nor bike.
RIDE_COLUMNS = ("ride_id", "started_at", "ended_at", "start_station_id", "end_station_id", "member_casual")


def trips_of_rides(rides: DataFrame, **filter_args) -> DataFrame:
    """Qualifying trips of a file in the newer layout, under the columns of the older one that the fact needs.

    Members are subscribers. The duration is the time from start to stop in whole seconds, so a
    ride without a readable start or stop doesn't qualify. Rows with the same ``ride_id`` count
    once (of different ones the least); those without an id count once if all columns are equal.
    """
    start, stop = local_timestamp_from_text("started_at"), local_timestamp_from_text("ended_at")
    seconds = F.floor((epoch_micros(stop) - epoch_micros(start)) / 1_000_000)
    trips = rides.select(
        "ride_id",
        *[F.when(F.col("ride_id").isNull(), c).alias(n) for n, c in row_digest(rides.columns).items()],
        seconds.cast("string").alias("tripduration"), F.col("started_at").alias("starttime"), F.col("ended_at").alias("stoptime"),
        "start_station_id", "end_station_id", F.lit(None).cast("string").alias("bikeid"),
        F.when(F.col("member_casual") == "member", QUALIFYING_USER_TYPE).otherwise("Customer").alias("usertype"),
        F.year(start).cast("string").alias("year"), F.month(start).cast("string").alias("month"),
    )
    keys = trips.columns[:3]
    trip = F.struct(*trips.columns[3:])
    return filter_trips(trips, **filter_args).groupBy(*keys).agg(F.min(trip).alias("trip")).select("trip.*")


def delivered_trip_facts(files: Mapping[str, DataFrame], dims: StarDimensions) -> DataFrame:
    """The fact columns of trip files in either layout, told apart by their columns, with the name of their ``source_file``."""
    parts = []
    for name, df in files.items():
        if set(RIDE_COLUMNS) <= set(df.columns):
            rows = trip_fact_rows(trips_of_rides(df), dims)
        else:
            rows = unique_trip_facts([df], dims)
        parts.append(rows.select(F.lit(name).alias("source_file"), *FACT_COLUMNS))
    return reduce(DataFrame.unionByName, parts)


def number_trip_fact(rows: DataFrame, load_time: datetime) -> DataFrame:
    """Add ``trip_id`` 1..N (order open) and the ``created_at`` load stamp."""
    numbered = with_dense_ids(rows, "trip_id")
    return numbered.withColumn("created_at", timestamp_literal(load_time))


def bike_usage_rows(fact: DataFrame) -> DataFrame:
    """Per ``bike_id`` of the fact (all NULLs as one group): trips and seconds ridden."""
    return fact.groupBy("bike_id").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum(F.col("trip_duration").cast("bigint")).cast("bigint").alias("total_duration"),
    )


def number_bike_usage(rows: DataFrame, load_time: datetime) -> DataFrame:
    """Add ``usage_id`` 1..M (order open) and the ``created_at`` load stamp."""
    numbered = with_dense_ids(rows, "usage_id")
    return numbered.withColumn("created_at", timestamp_literal(load_time)).select(
        "usage_id", "bike_id", "trip_count", "total_duration", "created_at"
    )


def stamped_trip_files(frames: dict[str, DataFrame], clock) -> list[DataFrame]:
    """Stamp each trip file with its own load time, as staging does."""
    return [stamp_ingest_time(df, clock()) for df in frames.values()]
