"""Data-quality reports over the raw trip files and the station table.

All of them are aggregations or joins over every row. Where a report
groups by a value that can be hot (a busy station, a repeated row), Spark's
partial aggregation collapses it before the shuffle; the per-bike sequence
report splits each bike's trips by day so no bike lands in one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.parsing import epoch_micros, int32_from_text, local_timestamp_from_text
from tripmart.operators.dimensions import broadcast_limit
from tripmart.operators.trips import (
    StarDimensions,
    filter_trips,
    lookup_bike,
    lookup_dates,
    lookup_stations,
    lookup_times,
    lookup_user_type,
    normalize_trips,
    split_timestamps,
)
from tripmart.sources.tables import FILE_YEARS, SHARED_TRIP_COLUMNS, TRIP_COLUMNS, tagged_trips


def _rows_at_most(df: DataFrame, limit: int) -> bool:
    """True if ``df`` has at most ``limit`` rows; reads no more than limit+1 per partition."""
    return df.limit(limit + 1).count() <= limit


def _maybe_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` only once its row count is proven to be within the limit."""
    return F.broadcast(df) if _rows_at_most(df, broadcast_limit(df.sparkSession)) else df


def _non_null_array(*items: Column) -> Column:
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def quarantine_bad_trips(files: Mapping[str, DataFrame]) -> DataFrame:
    """One row per raw trip row and broken rule, with the raw duration and times."""
    t = tagged_trips(files)
    d = int32_from_text("tripduration")
    s = local_timestamp_from_text("starttime")
    e = local_timestamp_from_text("stoptime")
    reasons = _non_null_array(
        F.when(d.isNull(), F.lit("bad_duration")),
        F.when(s.isNull(), F.lit("bad_starttime")),
        F.when(e.isNull(), F.lit("bad_stoptime")),
        F.when(s.isNotNull() & e.isNotNull() & (e < s), F.lit("stop_before_start")),
    )
    return t.select(
        "source_file", F.explode(reasons).alias("reason"), "tripduration", "starttime", "stoptime"
    )


def clean_trips(files: Mapping[str, DataFrame]) -> DataFrame:
    """The rows ``quarantine_bad_trips`` lets through, with ``source_file``."""
    d = int32_from_text("tripduration")
    s = local_timestamp_from_text("starttime")
    e = local_timestamp_from_text("stoptime")
    return tagged_trips(files).where(d.isNotNull() & s.isNotNull() & e.isNotNull() & (e >= s))


def duplicate_trip_report(files: Mapping[str, DataFrame]) -> DataFrame:
    """Row contents occurring more than once within one file, with their copies."""
    keys = ["source_file", *TRIP_COLUMNS]
    return (
        tagged_trips(files).groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    )


def cross_file_repeats(older: DataFrame, newer: DataFrame) -> DataFrame:
    """17-column contents present in both files, with occurrences in each.

    Each side is first reduced to distinct contents with a count, so the
    join sees every key at most once per side."""
    cols = list(SHARED_TRIP_COLUMNS)
    a = older.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies_2019"))
    b = newer.groupBy(*[F.col(c).alias(f"__r_{c}") for c in cols]).agg(F.count(F.lit(1)).alias("copies_2020"))
    cond = [F.col(c).eqNullSafe(F.col(f"__r_{c}")) for c in cols]
    return a.join(b, cond).select(*cols, "copies_2019", "copies_2020")


def duration_mismatch(files: Mapping[str, DataFrame], tolerance_seconds: float = 60.0) -> DataFrame:
    """Rows whose stated duration differs from stop minus start by more than the tolerance."""
    t = tagged_trips(files)
    d = int32_from_text("tripduration")
    s = local_timestamp_from_text("starttime")
    e = local_timestamp_from_text("stoptime")
    gap = ((epoch_micros(e) - epoch_micros(s)) / F.lit(1_000_000.0)).cast("double")
    return (
        t.select("source_file", "tripduration", "starttime", "stoptime", d.alias("__d"), gap.alias("gap_seconds"))
        .where(F.col("__d").isNotNull() & F.col("gap_seconds").isNotNull())
        .where(F.abs(F.col("gap_seconds") - F.col("__d")) > tolerance_seconds)
        .drop("__d")
    )


def late_rows_report(files: Mapping[str, DataFrame], file_years: Mapping[str, int] = FILE_YEARS) -> DataFrame:
    """Rows per file and start month whose start year is not the file's year."""
    t = tagged_trips(files)
    s = local_timestamp_from_text("starttime")
    year_of_file = F.element_at(F.create_map(*[x for k, v in file_years.items() for x in (F.lit(k), F.lit(v))]),
                                F.col("source_file"))
    return (
        t.select("source_file", s.alias("__s"), year_of_file.alias("__fy"))
        .where(F.col("__s").isNotNull() & (F.year("__s") != F.col("__fy")))
        .groupBy("source_file", F.format_string("%04d-%02d", F.year("__s"), F.month("__s")).alias("start_month"))
        .agg(F.count(F.lit(1)).alias("late_rows"))
    )


def user_type_share(files: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per file, year, month and raw usertype text, and their share of the file-month."""
    groups = ["source_file", "year", "month", "usertype"]
    counts = tagged_trips(files).groupBy(*groups).agg(F.count(F.lit(1)).alias("row_count"))
    per_month = Window.partitionBy("source_file", "year", "month")
    return counts.withColumn(
        "share", (F.col("row_count") / F.sum("row_count").over(per_month)).cast("double")
    )


def _station_roles(files: Mapping[str, DataFrame]) -> DataFrame:
    """One row per trip row and role (start, end): the station id read as an integer and the name."""
    t = tagged_trips(files)
    roles = F.array(
        F.struct(int32_from_text("start_station_id").alias("sid"), F.col("start_station_name").alias("name")),
        F.struct(int32_from_text("end_station_id").alias("sid"), F.col("end_station_name").alias("name")),
    )
    return t.select(F.explode(roles).alias("r")).select("r.sid", "r.name")


def station_name_drift(station: DataFrame, files: Mapping[str, DataFrame]) -> DataFrame:
    """Trimmed trip station names that differ from the table's trimmed name for the same id."""
    named = (
        _station_roles(files)
        .where(F.col("sid").isNotNull() & F.col("name").isNotNull())
        .groupBy("sid", F.trim("name").alias("trip_name"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    side = _maybe_broadcast(station.select("station_id", "station_name").where(F.col("station_name").isNotNull()))
    return (
        named.join(side, F.col("sid") == F.col("station_id"))
        .where(F.trim("station_name") != F.col("trip_name"))
        .select(F.col("station_id").cast("int").alias("station_nk"), "station_name", "trip_name", "occurrences")
    )


def station_coordinate_check(station: DataFrame, files: Mapping[str, DataFrame]) -> DataFrame:
    """Stations with missing, zero or impossible coordinates and the trip rows touching them."""
    lat, lon = F.col("latitude"), F.col("longitude")
    issues = _non_null_array(
        F.when(lat.isNull() | lon.isNull(), F.lit("missing")),
        F.when((lat == 0.0) & (lon == 0.0), F.lit("zero")),
        F.when((F.abs(lat) > 90.0) | (F.abs(lon) > 180.0), F.lit("out_of_range")),
    )
    flagged = station.select("station_id", "station_name", F.explode(issues).alias("issue"))
    flagged_ids = _maybe_broadcast(flagged.select(F.col("station_id").alias("fid")).distinct())
    t = tagged_trips(files)
    touched = t.select(
        F.explode(F.array_distinct(_non_null_array(
            int32_from_text("start_station_id").cast("bigint"), int32_from_text("end_station_id").cast("bigint")
        ))).alias("sid")
    )
    counts = (
        touched.join(flagged_ids, F.col("sid") == F.col("fid"), "left_semi")
        .groupBy("sid")
        .agg(F.count(F.lit(1)).alias("trip_rows"))
    )
    return flagged.join(counts, F.col("station_id") == F.col("sid"), "left").select(
        "station_id", "station_name", "issue", F.coalesce(F.col("trip_rows"), F.lit(0)).cast("bigint").alias("trip_rows")
    )


def bike_relocations(files: Mapping[str, DataFrame]) -> DataFrame:
    """Consecutive trips of a bike where the next start station is not the previous end station.

    Trips are ordered per bike by (start, stop, start station, end station).
    Each bike's trips are split into one group per start day: pairs inside
    a day come from a window over that day, and the pair that crosses
    from one active day to the next comes from a window over per-day
    first/last trips. A very busy bike thus spreads over many tasks: a day
    group holds at most the trips one bike can start in a day, and the
    second window holds one row per active day of a bike; neither grows
    with the size of the data.
    """
    qualifying = [filter_trips(df).select(*SHARED_TRIP_COLUMNS) for df in files.values()]
    trips = qualifying[0]
    for q in qualifying[1:]:
        trips = trips.unionByName(q)
    trips = trips.distinct()
    parsed = trips.select(
        int32_from_text("bikeid").alias("bike"),
        local_timestamp_from_text("starttime").alias("start"),
        local_timestamp_from_text("stoptime").alias("stop"),
        int32_from_text("start_station_id").alias("ss"),
        int32_from_text("end_station_id").alias("es"),
    ).where("bike IS NOT NULL AND start IS NOT NULL AND stop IS NOT NULL AND ss IS NOT NULL AND es IS NOT NULL")
    parsed = parsed.withColumn("day", F.to_date("start"))
    order = ["start", "stop", "ss", "es"]

    in_day = Window.partitionBy("bike", "day").orderBy(*order)
    within = parsed.select(
        "bike",
        F.lag("es").over(in_day).alias("from_station_nk"),
        F.col("ss").alias("to_station_nk"),
        F.lag("stop").over(in_day).alias("prev_stoptime"),
        F.col("start").alias("next_starttime"),
    ).where(F.col("prev_stoptime").isNotNull())

    trip = F.struct(*[F.col(c) for c in order])
    days = parsed.groupBy("bike", "day").agg(F.min(trip).alias("first"), F.max(trip).alias("last"))
    over_days = Window.partitionBy("bike").orderBy("day")
    across = days.select(
        "bike", F.lag("last").over(over_days).alias("prev"), "first"
    ).where(F.col("prev").isNotNull()).select(
        "bike",
        F.col("prev.es").alias("from_station_nk"),
        F.col("first.ss").alias("to_station_nk"),
        F.col("prev.stop").alias("prev_stoptime"),
        F.col("first.start").alias("next_starttime"),
    )
    return (
        within.unionByName(across)
        .where(F.col("from_station_nk") != F.col("to_station_nk"))
        .select(F.col("bike").alias("bike_nk"), "from_station_nk", "to_station_nk", "prev_stoptime", "next_starttime")
    )


# The eight trip-fact keys in report order.
FACT_KEYS = ("start_station", "end_station", "bike", "user_type", "start_date", "stop_date", "start_time", "stop_time")


def unmatched_keys_report(combined: DataFrame, dims: StarDimensions) -> DataFrame:
    """Per fact key: trips with no readable source value, readable but unmatched, and matched."""
    df = split_timestamps(normalize_trips(combined))
    readable = {
        "start_station": int32_from_text("start_station_nk"),
        "end_station": int32_from_text("end_station_nk"),
        "bike": int32_from_text("bike_nk"),
        "user_type": F.col("user_type_name"),
        "start_date": F.col("start_date"),
        "stop_date": F.col("stop_date"),
        "start_time": F.col("start_time"),
        "stop_time": F.col("stop_time"),
    }
    df = df.withColumns({f"__r_{k}": v.isNotNull() for k, v in readable.items()})
    df = lookup_dates(df, dims.dates)
    df = lookup_times(df, dims.times)
    df = lookup_stations(df, dims.station)
    df = lookup_user_type(df, dims.user_type)
    df = lookup_bike(df, dims.bike)
    ids = {
        "start_station": "start_station_id",
        "end_station": "end_station_id",
        "bike": "bike_id",
        "user_type": "user_type_id",
        "start_date": "start_date",
        "stop_date": "stop_date",
        "start_time": "start_time",
        "stop_time": "stop_time",
    }
    aggs = []
    for k in FACT_KEYS:
        r, m = F.col(f"__r_{k}"), F.col(ids[k]).isNotNull()
        aggs += [
            F.count_if(~r).alias(f"{k}__missing"),
            F.count_if(r & ~m).alias(f"{k}__unmatched"),
            F.count_if(m).alias(f"{k}__matched"),
        ]
    wide = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(k).alias("key_name"),
            F.col(f"{k}__missing").cast("bigint").alias("missing"),
            F.col(f"{k}__unmatched").cast("bigint").alias("unmatched"),
            F.col(f"{k}__matched").cast("bigint").alias("matched"),
        )
        for k in FACT_KEYS
    ]
    return wide.select(F.inline(F.array(*entries)))
