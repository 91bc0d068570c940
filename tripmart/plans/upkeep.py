"""Upkeep of a stored warehouse: purge old trips, summarise the rest, go back to an earlier load, compare the trip fact with the staged files.

All work on the tables as they are stored; the raw files are not needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import reports
from tripmart.operators.dimensions import LOADED_DIMENSIONS, Dimension
from tripmart.operators.trips import (
    FACT_COLUMNS, StarDimensions, bike_usage_rows, number_bike_usage, unique_trip_facts,
)
from tripmart.plans.refresh import START_MONTH, WAREHOUSE_TABLES, Clock, WarehouseLayout, publish, staging_table
from tripmart.session import now
from tripmart.sources.audit import AuditLog
from tripmart.sources.snapshots import Tables
from tripmart.sources.tables import TRIP_FILES, with_plain_headers


def stored_dimensions(tables: Tables) -> StarDimensions:
    """The dimensions of a built warehouse, with their row counts."""
    loaded = []
    for name in ("user_type", "station", "bike"):
        _, nk, id_col, _ = LOADED_DIMENSIONS[name]
        table = f"warehouse/dim_{name}"
        loaded.append(Dimension(tables.read(table), tables.rows(table), id_col, nk))
    return StarDimensions(*loaded, *[tables.read(f"warehouse/{t}") for t in ("dim_date", "dim_time")])


@dataclass(frozen=True)
class StoredTrips:
    """The trip fact of a built warehouse as the source of a report: all of it, or the given start months (202007; 0: no date)."""

    layout: WarehouseLayout
    months: tuple[int, ...] | None = None

    def read(self, spark: SparkSession, columns: Sequence[str]) -> tuple[DataFrame, StarDimensions]:
        """The fact's ``columns``, from the folders of the months alone, and the stored dimensions."""
        tables = self.layout.open(spark)
        return tables.read("warehouse/fact_trip_data", self.months).select(*columns), stored_dimensions(tables)


def purge_trips(
    spark: SparkSession, layout: WarehouseLayout, audit: AuditLog, first_kept: date, clock: Clock = now
) -> DataFrame:
    """Remove stored trips that started before ``first_kept`` and rebuild the usage fact from the rest.

    Trips without a start date stay, and every remaining trip keeps its id and
    stamp. Whole months go without being read; at most one month is rewritten.
    Both facts change together. Returns the usage per bike with the bike's own number.
    """
    tables, fact, usage = layout.open(spark), "warehouse/fact_trip_data", "warehouse/fact_bike_usage"
    month, load = first_kept.year * 100 + first_kept.month, tables.load()
    old = [m for m in tables.parts(fact) if m and m < month]
    split = [month] if first_kept.day > 1 and month in tables.parts(fact) else []
    rest = tables.read(fact, split).where(F.col("start_date") >= int(first_kept.strftime("%Y%m%d")))
    if old or split:
        load.replace_parts(rest, fact, START_MONTH, [*old, *split])
    load.replace(number_bike_usage(bike_usage_rows(load.read(fact)), clock()), usage)
    try:
        publish(load, audit, {"fact_trip_data": "warehouse", "fact_bike_usage": "warehouse"})
    finally:
        audit.flush()
    bikes = tables.read("warehouse/dim_bike").select("bike_id", "bike_nk")
    return tables.read(usage).join(bikes, "bike_id", "left").select("bike_id", "bike_nk", "trip_count", "total_duration")


def summarize_trips(spark: SparkSession, layout: WarehouseLayout, audit: AuditLog) -> DataFrame:
    """Replace the summary table behind dashboards, ``trip_summary``, from the stored trip fact and dimensions alone."""
    tables, summary = layout.open(spark), "warehouse/trip_summary"
    dims, load = stored_dimensions(tables), tables.load()
    try:
        load.replace(reports.trip_summary(tables.read("warehouse/fact_trip_data"), dims.station, dims.bike), summary)
        publish(load, audit, {"trip_summary": "warehouse"})
    finally:
        audit.flush()
    return tables.read(summary)


def restore_warehouse(spark: SparkSession, layout: WarehouseLayout, audit: AuditLog, load: int) -> DataFrame:
    """Put the loaded tables of the warehouse back to what they were after the given load, say before a bad delivery.

    Readers see all of them change at once; no row is read or copied. Returns, per
    table, its rows before and after, and the seconds ridden that a fact holds now.
    """
    tables = layout.open(spark)
    before = {t: tables.rows(f"warehouse/{t}") for t in WAREHOUSE_TABLES}
    try:
        with ExitStack() as steps:
            for table in WAREHOUSE_TABLES:
                steps.enter_context(audit.step("warehouse", "load", "warehouse", table))
            tables.restore(load, [f"warehouse/{t}" for t in WAREHOUSE_TABLES])
    finally:
        audit.flush()
    seconds = {"fact_trip_data": "trip_duration", "fact_bike_usage": "total_duration"}
    report = []
    for table in WAREHOUSE_TABLES:
        rows = tables.rows(f"warehouse/{table}")
        total = tables.read(f"warehouse/{table}").agg(F.sum(seconds[table])).first()[0] if table in seconds else None
        report.append((table, before[table], rows, total))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_after bigint, total_duration bigint")


def reconcile_months(
    spark: SparkSession, layout: WarehouseLayout, trip_files: Sequence[str] = TRIP_FILES
) -> DataFrame:
    """Per year and month text, the trips that the stored fact lost or holds too often.

    The staged files are turned into fact rows with the stored dimensions.
    Equal rows are counted on both sides in one aggregation, so a trip stored
    twice never makes pairs with its copies.
    """
    tables = layout.open(spark)
    staged = [with_plain_headers(tables.read(f"staging/{staging_table(f)}")) for f in trip_files]
    expected = unique_trip_facts(staged, stored_dimensions(tables))
    stored = tables.read("warehouse/fact_trip_data").select(*FACT_COLUMNS)
    sides = expected.withColumn("__tm_side", F.lit(1)).unionByName(stored.withColumn("__tm_side", F.lit(-1)))
    counts = sides.groupBy(*FACT_COLUMNS).agg(
        F.count_if(F.col("__tm_side") > 0).alias("expected_trips"),
        F.count_if(F.col("__tm_side") < 0).alias("stored_trips"),
    )
    surplus = F.col("expected_trips") - F.col("stored_trips")
    zero = F.lit(0).cast("bigint")
    parts = counts.select(
        "year", "month", zero.alias("staged_rows"), "expected_trips", "stored_trips",
        F.greatest(surplus, zero).alias("lost_trips"), F.greatest(-surplus, zero).alias("extra_trips"),
    )
    measures = parts.columns[2:]
    for df in staged:
        rows = df.groupBy("year", "month").agg(F.count(F.lit(1)).alias("staged_rows"))
        parts = parts.unionByName(rows.select("*", *[zero.alias(m) for m in measures[1:]]))
    return parts.groupBy("year", "month").agg(*[F.sum(m).alias(m) for m in measures])
