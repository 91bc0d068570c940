"""Full-reload jobs: raw inputs to staging, staging to the star schema, and both in turn.

Staging copies each input unchanged, stamped with its own load time. The
warehouse job rebuilds three loaded dimensions, the trip fact and the usage
fact; every table is written once and checked (natural keys, foreign keys)
before readers see it, so a violation leaves every table as
it was. Each extract, transform and load appends one audit row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from tripmart.operators.checks import ForeignKeyViolation, check_unique, fact_foreign_keys, orphan_ids
from tripmart.operators.dimensions import (
    LOADED_DIMENSIONS, Dimension, KeyViolation, build_dimension, build_loaded_dimensions, date_dimension, natural_key_stats_many,
    time_dimension,
)
from tripmart.operators.schema import stamp_ingest_time
from tripmart.operators.trips import (
    StarDimensions, bike_usage_rows, number_bike_usage, number_trip_fact, unique_trip_facts,
)
from tripmart.session import materialize, new_work_dir, now
from tripmart.sources.audit import AuditLog
from tripmart.sources.csv import read_large_csv
from tripmart.sources.jdbc import read_jdbc, write_jdbc
from tripmart.sources.snapshots import Load, Tables
from tripmart.sources.tables import INPUT_TABLES, TRIP_FILES, align_trip_columns, read_table

Clock = Callable[[], object]
Extractor = Callable[[], DataFrame]

# Staging table written for each input.
STAGING_TABLES = {
    "user_type": "user_type",
    "station": "station",
    "bike": "bike",
    "trips_2019": "trip_data_2019",
    "trips_2020": "trip_data_2020",
}


def staging_table(name: str) -> str:
    """The staging table of an input; further yearly trip files follow the first two."""
    return STAGING_TABLES.get(name, name.replace("trips_", "trip_data_", 1))


def source_label(name: str) -> str:
    """Where an input comes from, as the audit log names it."""
    return "csv" if name.startswith("trips_") else "source_db"


FACT_TRIP_SCHEMA = StructType(
    [StructField("trip_id", LongType())]
    + [StructField(c, IntegerType()) for c in ("trip_duration", "start_date", "start_time", "stop_date", "stop_time")]
    + [StructField(c, LongType()) for c in ("start_station_id", "end_station_id", "bike_id", "user_type_id")]
    + [StructField("year", StringType()), StructField("month", StringType()),
       StructField("created_at", TimestampNTZType())]
)
FACT_USAGE_SCHEMA = StructType(
    [StructField(c, LongType()) for c in ("usage_id", "bike_id", "trip_count", "total_duration")]
    + [StructField("created_at", TimestampNTZType())]
)


#: The fact's files are kept by month of start (yyyymm; 0 without a date), so that a change rewrites only its months.
START_MONTH = "start_date div 100"


@dataclass(frozen=True)
class WarehouseLayout:
    """Where staging tables, warehouse tables and the audit log live: Parquet tables under one root.

    Jobs ``open`` the tables, read them by ``area/table`` (``staging/bike``) and change them through
    a load, so a layout that keeps tables elsewhere (``JdbcWarehouseLayout``) runs the same jobs.
    """

    root: str

    @property
    def audit(self) -> str:
        return f"{self.root}/audit/etl_log"

    def open(self, spark: SparkSession) -> Tables:
        """All tables as the newest load left them."""
        return Tables(spark, self.root)

    def read(self, spark: SparkSession, area: str, table: str) -> DataFrame:
        return self.open(spark).read(f"{area}/{table}")

    def replace(self, df: DataFrame, area: str, table: str) -> int:
        """Replace a single table; returns its rows."""
        with self.open(df.sparkSession).load() as load:
            return load.replace(df, f"{area}/{table}")

    def exists(self, spark: SparkSession, area: str, table: str) -> bool:
        return self.open(spark).exists(f"{area}/{table}")


@dataclass(frozen=True)
class JdbcWarehouseLayout(WarehouseLayout):
    """Staging and warehouse tables in a relational database; the audit log under ``root``.

    Tables have their own names there (``bike``, ``dim_bike``, ``fact_trip_data``).
    """

    url: str = ""
    properties: tuple[tuple[str, str], ...] = ()

    def open(self, spark: SparkSession) -> DatabaseTables:
        return DatabaseTables(spark, self.url, dict(self.properties))


class DatabaseTables:
    """Tables of a database, with the methods of ``Tables`` that the refresh jobs need."""

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str]):
        self.spark, self.url, self.properties = spark, url, properties

    def read(self, name: str) -> DataFrame:
        return read_jdbc(self.spark, self.url, name.split("/")[-1], {**self.properties, "preferTimestampNTZ": "true"})

    def exists(self, name: str) -> bool:
        try:
            self.read(name).schema
            return True
        except Exception:
            return False

    def load(self) -> DatabaseLoad:
        return DatabaseLoad(self)


class DatabaseLoad:
    """New contents of database tables. Each is computed in full before the first table is emptied."""

    def __init__(self, tables: DatabaseTables):
        self._tables = tables
        self._frames: dict[str, DataFrame] = {}
        self._rows: dict[str, int] = {}

    def __enter__(self) -> DatabaseLoad:
        return self

    def __exit__(self, error: type | None, *_: object) -> None:
        if error is None:
            self.publish()

    def replace(self, df: DataFrame, name: str, by: str | None = None) -> int:
        self._frames[name] = materialize(df)
        self._rows[name] = self._frames[name].count()
        return self._rows[name]

    def clear(self, name: str, schema: StructType) -> None:
        self._frames[name] = self._tables.spark.createDataFrame([], schema)
        self._rows[name] = 0

    def rows(self, name: str) -> int:
        return self._rows[name]

    def read(self, name: str) -> DataFrame:
        return self._frames[name] if name in self._frames else self._tables.read(name)

    def publish(self) -> None:
        """Empty the tables, facts before the dimensions they refer to, then fill them in the order of the changes.

        A dimension that facts reference can only be truncated along with them; they are empty by then.
        """
        frames, self._frames = self._frames, {}
        url, properties = self._tables.url, self._tables.properties
        for name, df in reversed(frames.items()):
            write_jdbc(df.limit(0), url, name.split("/")[-1], {"cascadeTruncate": "true", **properties})
        for name, df in frames.items():
            write_jdbc(df, url, name.split("/")[-1], properties, mode="append")


def parquet_extractors(spark: SparkSession, source_dir: str) -> dict[str, Extractor]:
    """Readers of the five inputs stored as Parquet under ``source_dir``."""
    return {name: (lambda n=name: read_table(spark, source_dir, n)) for name in INPUT_TABLES}


def jdbc_extractors(
    spark: SparkSession, url: str, properties: Mapping[str, str] | None = None,
    tables: tuple[str, ...] = ("user_type", "station", "bike"), num_partitions: int | None = None,
) -> dict[str, Extractor]:
    """Readers of the operator's tables over JDBC, sliced by their key when ``num_partitions`` is given."""
    from tripmart.sources.jdbc import read_jdbc

    keys = {"user_type": "user_type_id", "station": "station_id", "bike": "bike_id"}
    return {
        t: (lambda t=t: read_jdbc(spark, url, t, properties, partition_column=keys.get(t), num_partitions=num_partitions))
        for t in tables
    }


def csv_extractors(
    spark: SparkSession, paths: Mapping[str, str], read: Callable[[SparkSession, str], DataFrame] = read_large_csv
) -> dict[str, Extractor]:
    """Readers of trip extracts delivered as CSV files, e.g. ``{"trips_2019": "/in/2019/*.csv"}``.

    ``read_csv_text`` suits files that aren't UTF-8 or hold single quotation marks in unquoted values.
    """
    return {name: (lambda p=path: read(spark, p)) for name, path in paths.items()}


def staging_refresh(
    spark: SparkSession, extractors: Mapping[str, Extractor], layout: WarehouseLayout, audit: AuditLog,
    clock: Clock = now,
) -> DataFrame:
    """Extract every input, then replace each staging table with it plus a ``created_at`` stamp.

    A trip file that lacks a column other than ``postal_code`` stops the job before any write.
    A table whose load fails keeps its content. Returns table_name, row_count and column_count per staging table.
    """
    frames = {}
    report = []
    try:
        for name, extract in extractors.items():
            with audit.step("staging", "extraction", source_label(name), name):
                frames[name] = extract()
                if name.startswith("trips_"):
                    align_trip_columns(frames[name])
        tables = layout.open(spark)
        for name, df in frames.items():
            target = staging_table(name)
            with audit.step("staging", "load", source_label(name), target), tables.load() as load:
                stamped = stamp_ingest_time(df, clock())
                report.append((target, load.replace(stamped, f"staging/{target}"), len(stamped.columns)))
    finally:
        audit.flush()
    return spark.createDataFrame(report, "table_name string, row_count bigint, column_count int")


def ensure_calendar(spark: SparkSession, tables: Tables | DatabaseTables, load: Load | DatabaseLoad) -> tuple[DataFrame, DataFrame]:
    """dim_date and dim_time, generated by the first load that needs them."""
    for name, build in (("warehouse/dim_date", date_dimension), ("warehouse/dim_time", time_dimension)):
        if not tables.exists(name):
            load.replace(build(spark), name)
    return load.read("warehouse/dim_date"), load.read("warehouse/dim_time")


def warehouse_refresh(
    spark: SparkSession, layout: WarehouseLayout, audit: AuditLog, clock: Clock = now,
    trip_files: Sequence[str] = TRIP_FILES,
) -> DataFrame:
    """Rebuild dim_user_type, dim_station, dim_bike, fact_trip_data and fact_bike_usage from staging.

    The fact holds the trips of all ``trip_files``. A user-type name that
    occurs twice would double its trips, so it raises before any write.
    Readers see all five new tables at once, after every check has passed.
    Returns table_name and row_count per table written.
    """
    try:
        return _rebuild_warehouse(spark, layout, audit, clock, trip_files)
    finally:
        audit.flush()


def _rebuild_warehouse(
    spark: SparkSession, layout: WarehouseLayout, audit: AuditLog, clock: Clock, trip_files: Sequence[str]
) -> DataFrame:
    tables = layout.open(spark)
    load = tables.load()
    dates, times = ensure_calendar(spark, tables, load)
    src = {}
    for name in ("user_type", "station", "bike"):
        with audit.step("warehouse", "extraction", "staging", name):
            src[name] = tables.read(f"staging/{name}")
    with audit.step("warehouse", "extraction", "staging", "combined_trip_data"):
        trips = [tables.read(f"staging/{staging_table(f)}") for f in trip_files]
    load_time = clock()
    stats = natural_key_stats_many({n: (src[n], LOADED_DIMENSIONS[n][0]) for n in src})
    dims = {}
    for name in ("user_type", "station", "bike"):
        with audit.step("warehouse", "transform", "staging", f"dim_{name}"):
            if name == "user_type":
                _raise_on_repeats(check_unique([(name, src[name], "user_type_name")]))
            source_key, nk, id_col, attrs = LOADED_DIMENSIONS[name]
            built = build_dimension(src[name], source_key, nk, id_col, attrs, load_time, name, stats[name])
            load.replace(built.frame, f"warehouse/dim_{name}")
            dims[name] = Dimension(load.read(f"warehouse/dim_{name}"), built.rows, id_col, nk)
    star = StarDimensions(dims["user_type"], dims["station"], dims["bike"], dates, times)
    with audit.step("warehouse", "transform", "staging", "fact_trip_data"):
        load.replace(number_trip_fact(unique_trip_facts(trips, star), load_time), "warehouse/fact_trip_data", START_MONTH)
        fact = load.read("warehouse/fact_trip_data")
        _raise_on_orphans(orphan_ids(fact_foreign_keys(fact, None, star)))
    with audit.step("warehouse", "transform", "warehouse", "fact_bike_usage"):
        load.replace(number_bike_usage(bike_usage_rows(fact), load_time), "warehouse/fact_bike_usage")
        _raise_on_orphans(orphan_ids(fact_foreign_keys(None, load.read("warehouse/fact_bike_usage"), star)))
    written = ["dim_user_type", "dim_station", "dim_bike", "fact_trip_data", "fact_bike_usage"]
    publish(load, audit, {name: "warehouse" if name == "fact_bike_usage" else "staging" for name in written})
    return spark.createDataFrame([(name, load.rows(f"warehouse/{name}")) for name in written], "table_name string, row_count bigint")


def publish(load: Load | DatabaseLoad, audit: AuditLog, sources: Mapping[str, str]) -> None:
    """Publish a load, with one audit row for each of its tables: all succeed or all fail."""
    with ExitStack() as steps:
        for table, source in sources.items():
            steps.enter_context(audit.step("warehouse", "load", source, table))
        load.publish()


def _raise_on_repeats(repeated: DataFrame) -> None:
    found = repeated.limit(5).collect()
    if found:
        raise KeyViolation(f"repeated names that would multiply trips, e.g. {[tuple(r) for r in found]}")


def _raise_on_orphans(violations: DataFrame) -> None:
    found = violations.limit(5).collect()
    if found:
        raise ForeignKeyViolation(f"fact ids without a parent row, e.g. {[tuple(r) for r in found]}")


def full_refresh(
    spark: SparkSession, extractors: Mapping[str, Extractor], layout: WarehouseLayout, audit: AuditLog,
    clock: Clock = now,
) -> DataFrame:
    """Staging, then (only if staging succeeded) the warehouse; one row per table written."""
    staged = staging_refresh(spark, extractors, layout, audit, clock).collect()
    trip_files = [name for name in extractors if name.startswith("trips_")]
    built = warehouse_refresh(spark, layout, audit, clock, trip_files).collect()
    rows = [("staging", r["table_name"], r["row_count"]) for r in staged]
    rows += [("warehouse", r["table_name"], r["row_count"]) for r in built]
    return spark.createDataFrame(rows, "phase string, table_name string, row_count bigint")


def _fresh(spark: SparkSession, label: str) -> tuple[WarehouseLayout, AuditLog]:
    layout = WarehouseLayout(new_work_dir(spark, label))
    return layout, AuditLog(spark, layout.audit, buffered=True)


def run_staging_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the inputs of ``source_dir`` into a fresh warehouse folder."""
    layout, audit = _fresh(spark, "staging")
    return staging_refresh(spark, parquet_extractors(spark, source_dir), layout, audit)


def run_audit_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit rows of one clean staging run into an empty log."""
    layout, audit = _fresh(spark, "audit")
    staging_refresh(spark, parquet_extractors(spark, source_dir), layout, audit)
    return audit.read()


def run_warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the inputs, then rebuild the warehouse from the staged copies."""
    layout, audit = _fresh(spark, "warehouse")
    staging_refresh(spark, parquet_extractors(spark, source_dir), layout, audit)
    return warehouse_refresh(spark, layout, audit)


def run_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the inputs of ``source_dir`` and rebuild the warehouse in a fresh folder."""
    layout, audit = _fresh(spark, "full")
    return full_refresh(spark, parquet_extractors(spark, source_dir), layout, audit)


def reload_dimension(
    spark: SparkSession, layout: WarehouseLayout, audit: AuditLog, name: str, source: DataFrame, clock: Clock = now
) -> int:
    """Reload one loaded dimension from ``source``: ids restart at 1 and the facts, which held the old ids, are emptied."""
    with audit.step("warehouse", "load", "staging", f"dim_{name}"), layout.open(spark).load() as load:
        rows = load.replace(build_loaded_dimensions({name: source}, clock())[name].frame, f"warehouse/dim_{name}")
        load.clear("warehouse/fact_trip_data", FACT_TRIP_SCHEMA)
        load.clear("warehouse/fact_bike_usage", FACT_USAGE_SCHEMA)
        return rows


WAREHOUSE_TABLES = ("dim_bike", "dim_station", "dim_user_type", "fact_trip_data", "fact_bike_usage")


def table_stats(spark: SparkSession, layout: WarehouseLayout) -> DataFrame:
    """Rows and first-column id range of each warehouse table."""
    parts, tables = [], layout.open(spark)
    for t in WAREHOUSE_TABLES:
        df = tables.read(f"warehouse/{t}")
        first = df.columns[0]
        parts.append(df.agg(
            F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
            F.min(first).cast("bigint").alias("min_id"), F.max(first).cast("bigint").alias("max_id"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_load_cascade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a warehouse, reload dim_bike from the bike table, and report every table."""
    layout, audit = _fresh(spark, "cascade")
    full_refresh(spark, parquet_extractors(spark, source_dir), layout, audit)
    reload_dimension(spark, layout, audit, "bike", read_table(spark, source_dir, "bike"))
    return table_stats(spark, layout)
