"""Constraint checks that return the violating rows instead of rejecting a load.

Each check is one distributed pass: NULL keys are a filter, repeated keys a
grouped count (partially aggregated before the shuffle, so a hot key costs
one row per partition), and orphan ids an anti-join of distinct ids against the
parent keys, broadcast when the parent's size is known to be small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.dimensions import CALENDAR_DAYS, CLOCK_MINUTES, fits_broadcast
from tripmart.session import materialize


class ForeignKeyViolation(ValueError):
    """Fact ids that have no parent row."""


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def check_not_null(rules: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """One row per source row and required column that is NULL, with the row as JSON text."""
    parts = []
    for table, (df, columns) in rules.items():
        text = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
        for c in columns:
            parts.append(
                df.where(F.col(c).isNull()).select(
                    F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), text.alias("row_text")
                )
            )
    return _union(parts)


def check_unique(rules: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """One row per rule and non-NULL value that occurs more than once, with its number of rows."""
    parts = [
        df.where(F.col(c).isNotNull())
        .groupBy(F.col(c).alias("__v"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(
            F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
            F.col("__v").cast("string").alias("key_value"), "copies",
        )
        for table, df, c in rules
    ]
    return _union(parts)


@dataclass(frozen=True)
class ForeignKey:
    """``fact.fk_column`` must name a ``parent.parent_key`` whenever it is not NULL."""

    fact_table: str
    fact: DataFrame
    fk_column: str
    row_id: str
    parent_name: str
    parent: DataFrame
    parent_key: str
    parent_rows: int | None = None


def orphan_ids(rules: Sequence[ForeignKey]) -> DataFrame:
    """fact_table, fk_column and fk_value of every non-NULL id with no parent, once each.

    Each key column is read by itself and reduced to its distinct ids before anything is
    shuffled or joined. Parents of known small size are broadcast.
    """
    parts = []
    for r in rules:
        ids = r.fact.select(F.col(r.fk_column).cast("bigint").alias("fk_value")).where("fk_value IS NOT NULL").distinct()
        keys = r.parent.select(F.col(r.parent_key).cast("bigint").alias("__k"))
        keys = F.broadcast(keys) if fits_broadcast(r.fact.sparkSession, r.parent_rows) else keys
        orphans = ids.join(keys, F.col("fk_value") == F.col("__k"), "left_anti")
        parts.append(orphans.select(F.lit(r.fact_table).alias("fact_table"), F.lit(r.fk_column).alias("fk_column"), "fk_value"))
    return _union(parts)


def check_foreign_keys(rules: Sequence[ForeignKey]) -> DataFrame:
    """fact_table, fk_column, fk_value, row_id for every non-NULL id with no parent.

    Rows are looked up only in the columns that have orphan ids, so a clean fact costs no more than ``orphan_ids``.
    """
    found = materialize(orphan_ids(rules))
    counts = {(r.fact_table, r.fk_column): r["count"] for r in found.groupBy("fact_table", "fk_column").count().collect()}
    parts = [found.withColumn("row_id", F.lit(0).cast("bigint")).limit(0)]
    for r in rules:
        n = counts.get((r.fact_table, r.fk_column))
        if n:
            orphans = found.where((F.col("fact_table") == r.fact_table) & (F.col("fk_column") == r.fk_column))
            orphans = F.broadcast(orphans) if fits_broadcast(r.fact.sparkSession, n) else orphans
            rows = r.fact.select(F.col(r.fk_column).cast("bigint").alias("fk_value"), F.col(r.row_id).cast("bigint").alias("row_id"))
            parts.append(rows.join(orphans, "fk_value").select("fact_table", "fk_column", "fk_value", "row_id"))
    return _union(parts)


def fact_foreign_keys(fact: DataFrame | None, usage: DataFrame | None, dims) -> list[ForeignKey]:
    """The nine foreign keys of fact_trip_data and fact_bike_usage against the star's dimensions."""
    st, bk, ut = dims.station, dims.bike, dims.user_type
    rules = []
    if fact is not None:
        rules += [
            ForeignKey("fact_trip_data", fact, "start_station_id", "trip_id", "dim_station", st.frame, "station_id", st.rows),
            ForeignKey("fact_trip_data", fact, "end_station_id", "trip_id", "dim_station", st.frame, "station_id", st.rows),
            ForeignKey("fact_trip_data", fact, "bike_id", "trip_id", "dim_bike", bk.frame, "bike_id", bk.rows),
            ForeignKey("fact_trip_data", fact, "user_type_id", "trip_id", "dim_user_type", ut.frame, "user_type_id", ut.rows),
            ForeignKey("fact_trip_data", fact, "start_date", "trip_id", "dim_date", dims.dates, "date_id", CALENDAR_DAYS),
            ForeignKey("fact_trip_data", fact, "stop_date", "trip_id", "dim_date", dims.dates, "date_id", CALENDAR_DAYS),
            ForeignKey("fact_trip_data", fact, "start_time", "trip_id", "dim_time", dims.times, "time_id", CLOCK_MINUTES),
            ForeignKey("fact_trip_data", fact, "stop_time", "trip_id", "dim_time", dims.times, "time_id", CLOCK_MINUTES),
        ]
    if usage is not None:
        rules.append(ForeignKey("fact_bike_usage", usage, "bike_id", "usage_id", "dim_bike", bk.frame, "bike_id", bk.rows))
    return rules
