"""Jobs that build the star schema in memory and report on it.

Each job takes the folder of input tables and returns a lazy DataFrame.
Dimensions are validated and numbered by ascending natural key; the trip
fact is the combined subscriber trips with eight looked-up keys. Reports also
take ``StoredTrips``: they then read a built warehouse and no raw file.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import checks, dimensions, reports
from tripmart.operators import trips as trip_ops
from tripmart.operators.trips import (
    StarDimensions,
    build_dimensions,
    combine_trips,
    number_bike_usage,
    number_trip_fact,
    stamped_trip_files,
    trip_fact_rows,
    unique_trip_facts,
)
from tripmart.plans.upkeep import StoredTrips
from tripmart.session import new_work_dir, now
from tripmart.sources.partitioned import read_month, write_partitioned
from tripmart.sources.tables import read_table, read_trip_files

Clock = Callable[[], datetime]


def star_dimensions(spark: SparkSession, source_dir: str, load_time: datetime | None = None) -> StarDimensions:
    """Validated dimensions built from the source tables in ``source_dir``."""
    return build_dimensions(
        spark,
        read_table(spark, source_dir, "user_type"),
        read_table(spark, source_dir, "station"),
        read_table(spark, source_dir, "bike"),
        load_time,
    )


def combined_trips(spark: SparkSession, source_dir: str, clock: Clock = now) -> DataFrame:
    """Subscriber trips over 500 s of both files, each file stamped with its own load time,
    as one distinct union over 19 columns."""
    return combine_trips(stamped_trip_files(read_trip_files(spark, source_dir), clock))


def fact_and_dimensions(
    spark: SparkSession, source_dir: str | StoredTrips, clock: Clock = now, columns: Sequence[str] = trip_ops.FACT_COLUMNS
) -> tuple[DataFrame, StarDimensions]:
    """The trip-fact columns (without ids) and the dimensions they refer to.

    A report names the ``columns`` it uses, so that no other key is looked up.
    """
    if isinstance(source_dir, StoredTrips):
        return source_dir.read(spark, columns)
    dims = star_dimensions(spark, source_dir)
    return unique_trip_facts(stamped_trip_files(read_trip_files(spark, source_dir), clock), dims, columns), dims


def trip_fact(spark: SparkSession, source_dir: str, clock: Clock = now) -> DataFrame:
    """The trip fact with ``trip_id`` 1..N and its load stamp."""
    rows, _ = fact_and_dimensions(spark, source_dir, clock)
    return number_trip_fact(rows, clock())


def bike_usage(spark: SparkSession, source_dir: str | StoredTrips, clock: Clock = now) -> DataFrame:
    """Per-bike trips and seconds ridden over the trip fact, with ``usage_id`` and stamp."""
    rows, _ = fact_and_dimensions(spark, source_dir, clock, columns=("bike_id", "trip_duration"))
    return number_bike_usage(reports.bike_usage(rows), clock())


def trips_by_weekday(spark: SparkSession, source_dir: str | StoredTrips) -> DataFrame:
    """Trips, total and mean duration per weekday of the start date."""
    fact, dims = fact_and_dimensions(spark, source_dir, columns=("start_date", "trip_duration"))
    return reports.trips_by_weekday(fact, dims.dates)


def trips_by_hour(spark: SparkSession, source_dir: str | StoredTrips) -> DataFrame:
    """Trips and mean duration per written hour of the start time."""
    fact, dims = fact_and_dimensions(spark, source_dir, columns=("start_time", "trip_duration"))
    return reports.trips_by_hour(fact, dims.times)


def weekend_weekday_usage(spark: SparkSession, source_dir: str | StoredTrips) -> DataFrame:
    """Trips, total and mean duration per start year, weekend against weekday."""
    fact, dims = fact_and_dimensions(spark, source_dir, columns=("start_date", "trip_duration"))
    return reports.weekend_weekday_usage(fact, dims.dates)


def monthly_trip_summary(spark: SparkSession, source_dir: str | StoredTrips) -> DataFrame:
    """Trips, distinct bikes, total and mean duration per calendar month of the start."""
    fact, dims = fact_and_dimensions(spark, source_dir, columns=("start_date", "bike_id", "trip_duration"))
    return reports.monthly_trip_summary(fact, dims.dates)


def quarterly_duration_stats(spark: SparkSession, source_dir: str | StoredTrips) -> DataFrame:
    """Trips and minimum, maximum, total and mean duration per start year and quarter."""
    fact, dims = fact_and_dimensions(spark, source_dir, columns=("start_date", "trip_duration"))
    return reports.quarterly_duration_stats(fact, dims.dates)


def day_night_usage(spark: SparkSession, source_dir: str | StoredTrips) -> DataFrame:
    """Trips and mean duration per day/night and AM/PM of the start time."""
    fact, dims = fact_and_dimensions(spark, source_dir, columns=("start_time", "trip_duration"))
    return reports.day_night_usage(fact, dims.times)


def station_flows(spark: SparkSession, source_dir: str | StoredTrips) -> DataFrame:
    """Departures, arrivals and net inflow for every station of the dimension."""
    fact, dims = fact_and_dimensions(spark, source_dir, columns=("start_station_id", "end_station_id"))
    return reports.station_flows(fact, dims.station)


def station_hourly_net_flow(spark: SparkSession, source_dir: str | StoredTrips) -> DataFrame:
    """Departures, arrivals and net inflow per station and hour of day."""
    fact, _ = fact_and_dimensions(spark, source_dir, columns=("start_station_id", "end_station_id", "start_time", "stop_time"))
    return reports.station_hourly_net_flow(fact)


def top_routes(spark: SparkSession, source_dir: str | StoredTrips) -> DataFrame:
    """The ten most frequent start-to-end station pairs with their mean duration."""
    fact, dims = fact_and_dimensions(spark, source_dir, columns=("start_station_id", "end_station_id", "trip_duration"))
    return reports.top_routes(fact, dims.station)


def top_bikes(spark: SparkSession, source_dir: str | StoredTrips) -> DataFrame:
    """The ten bikes with the most riding time, as maintenance candidates."""
    fact, dims = fact_and_dimensions(spark, source_dir, columns=("bike_id", "trip_duration"))
    return reports.top_bikes(fact, dims.bike)


def overnight_trips(spark: SparkSession, source_dir: str | StoredTrips) -> DataFrame:
    """Per start date, trips ending on a later date and the longest span in days."""
    fact, _ = fact_and_dimensions(spark, source_dir, columns=("start_date", "stop_date"))
    return reports.overnight_trips(fact)


def daily_active_bikes(spark: SparkSession, source_dir: str | StoredTrips) -> DataFrame:
    """Per start date, trips and the exact number of distinct bikes used."""
    fact, _ = fact_and_dimensions(spark, source_dir, columns=("start_date", "bike_id"))
    return reports.daily_active_bikes(fact)


def idle_bikes(spark: SparkSession, source_dir: str | StoredTrips) -> DataFrame:
    """Bikes of the dimension that made no qualifying trip."""
    fact, dims = fact_and_dimensions(spark, source_dir, columns=("bike_id",))
    return reports.idle_bikes(fact, dims.bike)


def station_rolling_7d(spark: SparkSession, source_dir: str | StoredTrips) -> DataFrame:
    """Per start station and day, that day's trips and those of the 7 days ending on it."""
    fact, _ = fact_and_dimensions(spark, source_dir, columns=("start_station_id", "start_date"))
    return reports.station_rolling_7d(fact)


def duration_quantiles_approx(spark: SparkSession, source_dir: str | StoredTrips) -> DataFrame:
    """Median and 90th percentile duration per start station from a mergeable sketch."""
    fact, _ = fact_and_dimensions(spark, source_dir, columns=("start_station_id", "trip_duration"))
    return reports.duration_quantiles_approx(fact)


def distinct_bikes_approx(spark: SparkSession, source_dir: str | StoredTrips) -> DataFrame:
    """Estimated distinct bikes per start station from a bounded-size sketch."""
    fact, _ = fact_and_dimensions(spark, source_dir, columns=("start_station_id", "bike_id"))
    return reports.distinct_bikes_approx(fact)


def dim_user_type(spark: SparkSession, source_dir: str, clock: Clock = now) -> DataFrame:
    """The user-type dimension: natural key, id by ascending key, name and load stamp."""
    return dimensions.dim_user_type(read_table(spark, source_dir, "user_type"), clock()).frame


def dim_station(spark: SparkSession, source_dir: str, clock: Clock = now) -> DataFrame:
    """The station dimension: natural key, id by ascending key, name, coordinates and load stamp."""
    return dimensions.dim_station(read_table(spark, source_dir, "station"), clock()).frame


def dim_bike(spark: SparkSession, source_dir: str, clock: Clock = now) -> DataFrame:
    """The bike dimension: natural key, id by ascending key, attributes and load stamp."""
    return dimensions.dim_bike(read_table(spark, source_dir, "bike"), clock()).frame


def lookup_bike_2020(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every trips_2020 row with the bike dimension's id for its bikeid."""
    dims = star_dimensions(spark, source_dir)
    trips = read_table(spark, source_dir, "trips_2020")
    return trip_ops.lookup_bike(trips, dims.bike, key="bikeid").select("bikeid", "bike_id")


def lookup_user_type_2020(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every trips_2020 row with the user-type id of the matching name."""
    dims = star_dimensions(spark, source_dir)
    trips = read_table(spark, source_dir, "trips_2020")
    return trip_ops.lookup_user_type(trips, dims.user_type, key="usertype").select("usertype", "user_type_id")


def lookup_stations_2020(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every trips_2020 row with start and end station ids from the one station dimension."""
    dims = star_dimensions(spark, source_dir)
    trips = trip_ops.normalize_trips(read_table(spark, source_dir, "trips_2020"))
    return trip_ops.lookup_stations(trips, dims.station).select(
        "start_station_nk", "end_station_nk", "start_station_id", "end_station_id"
    )


def lookup_dates_2020(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every trips_2020 row with calendar ids of its start and stop dates."""
    trips = trip_ops.split_timestamps(read_table(spark, source_dir, "trips_2020"))
    dates = dimensions.date_dimension(spark)
    return trip_ops.lookup_dates(trips, dates).select("starttime", "stoptime", "start_date", "stop_date")


def lookup_times_2020(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every trips_2020 row with clock ids of its start and stop minutes."""
    trips = trip_ops.split_timestamps(read_table(spark, source_dir, "trips_2020"))
    times = dimensions.time_dimension(spark)
    return trip_ops.lookup_times(trips, times).select("starttime", "stoptime", "start_time", "stop_time")


def project_fact_2020(spark: SparkSession, source_dir: str) -> DataFrame:
    """Qualifying trips_2020 rows (not de-duplicated) after all lookups, as the eleven fact columns."""
    dims = star_dimensions(spark, source_dir)
    return trip_fact_rows(trip_ops.filter_trips(read_table(spark, source_dir, "trips_2020")), dims)


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source rows whose natural key is NULL, for the three loaded dimensions."""
    return checks.check_not_null({
        "user_type": (read_table(spark, source_dir, "user_type"), ["user_type_id"]),
        "station": (read_table(spark, source_dir, "station"), ["station_id"]),
        "bike": (read_table(spark, source_dir, "bike"), ["bike_id"]),
    })


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated natural keys of the three sources, and repeated user-type names."""
    ut = read_table(spark, source_dir, "user_type")
    return checks.check_unique([
        ("user_type", ut, "user_type_id"),
        ("station", read_table(spark, source_dir, "station"), "station_id"),
        ("bike", read_table(spark, source_dir, "bike"), "bike_id"),
        ("user_type", ut, "user_type_name"),
    ])


def check_foreign_keys(spark: SparkSession, source_dir: str, clock: Clock = now) -> DataFrame:
    """Orphan ids of both facts, built with ids as the warehouse builds them."""
    rows, dims = fact_and_dimensions(spark, source_dir, clock)
    fact = number_trip_fact(rows, clock())
    usage = number_bike_usage(reports.bike_usage(fact), clock())
    return checks.check_foreign_keys(checks.fact_foreign_keys(fact, usage, dims))


# The trip fact's declared columns, used to read partitions back with text partition values.
FACT_SCHEMA_DDL = (
    "trip_id bigint, trip_duration int, start_date int, start_time int, stop_date int, stop_time int, "
    "start_station_id bigint, end_station_id bigint, bike_id bigint, user_type_id bigint, year string, "
    "month string, created_at timestamp_ntz"
)


def month_slice_read(spark: SparkSession, source_dir: str, year: str = "2020", month: str = "7") -> DataFrame:
    """Write the trip fact partitioned by year and month text, then read one month back."""
    path = new_work_dir(spark, "month-slice") + "/fact_trip_data"
    write_partitioned(trip_fact(spark, source_dir), path, ("year", "month"))
    return read_month(spark, path, FACT_SCHEMA_DDL, {"year": year, "month": month})


def bike_monthly_usage(spark: SparkSession, source_dir: str | StoredTrips) -> DataFrame:
    """Trips and seconds ridden per bike and start month."""
    fact, _ = fact_and_dimensions(spark, source_dir, columns=("bike_id", "start_date", "trip_duration"))
    return reports.bike_monthly_usage(fact)


def route_duration_quantiles(spark: SparkSession, source_dir: str | StoredTrips) -> DataFrame:
    """Median and 90th percentile duration per directed station pair, to spot slow routes."""
    fact, _ = fact_and_dimensions(spark, source_dir, columns=("start_station_id", "end_station_id", "trip_duration"))
    return reports.route_duration_quantiles(fact)
