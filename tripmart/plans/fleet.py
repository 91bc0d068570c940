"""Jobs for running the fleet, over the trip fact or the raw trip files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import fleet
from tripmart.operators.rebalancing import rebalancing_plan
from tripmart.plans import star
from tripmart.session import materialize
from tripmart.sources.tables import SHARED_TRIP_COLUMNS, read_trip_files, tagged_trips

# The dates that the two yearly trip files cover.
FIRST_DAY, LAST_DAY = date(2019, 1, 1), date(2020, 12, 31)


def station_daily_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station and day, bikes that left minus bikes that arrived, to plan rebalancing runs."""
    fact, dims = star.fact_and_dimensions(
        spark, source_dir, columns=("start_station_id", "end_station_id", "start_date", "stop_date")
    )
    return fleet.station_daily_balance(fact, dims.station)


def subscriber_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscribers' trips and riding time by birth decade and gender."""
    return fleet.subscriber_demographics(star.combined_trips(spark, source_dir))


def fleet_peak_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, the most trips under way at once, to decide how many bikes the fleet needs."""
    trips = tagged_trips(read_trip_files(spark, source_dir)).select(*SHARED_TRIP_COLUMNS)
    return fleet.fleet_peak_use(trips, FIRST_DAY, LAST_DAY)


def bike_trip_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips that overlap another trip of the same bike."""
    return fleet.bike_trip_conflicts(tagged_trips(read_trip_files(spark, source_dir)).select(*SHARED_TRIP_COLUMNS))


def station_rebalancing_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, how many bikes to move from which station to which, over the least distance, to undo the day's imbalance."""
    fact, dims = star.fact_and_dimensions(
        spark, source_dir, columns=("start_station_id", "end_station_id", "start_date", "stop_date")
    )
    return rebalancing_plan(fleet.station_daily_balance(fact, dims.station), dims.station)


def station_overnight_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bikes standing at each station at the end of each day, estimated from the trips."""
    return fleet.station_overnight_stock(tagged_trips(read_trip_files(spark, source_dir)), FIRST_DAY, LAST_DAY)


def station_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departures to expect per station and day of the last quarter of 2020, to plan staff and bikes."""
    fact, dims = star.fact_and_dimensions(spark, source_dir, columns=("start_station_id", "start_date"))
    daily = materialize(fleet.daily_departures(fact))
    return fleet.demand_forecast(daily, dims.station, FIRST_DAY, date(2020, 10, 1), LAST_DAY)
