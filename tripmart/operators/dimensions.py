"""Dimensions: loaded ones with natural and surrogate keys, generated calendar and clock.

A loaded dimension renames the source key to ``*_nk`` (a 32-bit natural
key), numbers rows 1..N by ascending natural key into ``*_id`` and stamps the
load time. It is only built if every natural key is present, unique and
fits 32 bits; that is checked in one aggregate before anything else runs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tripmart.functions.calendar import date_attributes, time_attributes
from tripmart.operators.keys import with_dense_ids
from tripmart.operators.schema import timestamp_literal

# The calendar's first and last day.
CALENDAR_FIRST = date(1998, 1, 1)
CALENDAR_LAST = date(2077, 12, 31)

# Rows of the generated calendar and clock.
CALENDAR_DAYS = (CALENDAR_LAST - CALENDAR_FIRST).days + 1
CLOCK_MINUTES = 1440

# Dimensions with at most this many rows are broadcast to lookups, unless the
# session sets ``spark.tripmart.broadcastRows``.
BROADCAST_ROWS = 2_000_000
BROADCAST_ROWS_SETTING = "spark.tripmart.broadcastRows"


# Distinct join-key values given to rows with a NULL key in a shuffled lookup.
NULL_KEY_SPREAD = 1 << 16


def broadcast_limit(spark: SparkSession) -> int:
    """The largest row count of a table that may be broadcast to every task."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(BROADCAST_ROWS)))


def fits_broadcast(spark: SparkSession, rows: int | None) -> bool:
    """True if a table of exactly or at most ``rows`` rows may be broadcast."""
    return rows is not None and rows <= broadcast_limit(spark)


class KeyViolation(ValueError):
    """Natural keys that are NULL, repeated or outside 32-bit range."""


@dataclass(frozen=True)
class Dimension:
    """A dimension frame with its exact row count, used to size joins.

    With ``dated``, it holds a row per period of validity, and facts get the one of their start date.
    """

    frame: DataFrame
    rows: int
    id_col: str
    nk_col: str
    dated: bool = False


def natural_key_stats(source: DataFrame, key: str) -> dict[str, int]:
    """Rows, NULL keys, repeated key values and keys outside 32 bits, in one job."""
    return natural_key_stats_many({"t": (source, key)})["t"]


def natural_key_stats_many(tables: dict[str, tuple[DataFrame, str]]) -> dict[str, dict[str, int]]:
    """``natural_key_stats`` of several tables from one job over their union."""
    # Integral keys are compared as 8-byte longs; any other key type as a wide decimal.
    integral = all(isinstance(df.schema[key].dataType, IntegralType) for df, key in tables.values())
    key_type = "bigint" if integral else "decimal(38,0)"
    parts = [
        df.select(F.lit(name).alias("t"), F.col(key).cast(key_type).alias("k"))
        for name, (df, key) in tables.items()
    ]
    keys = parts[0]
    for p in parts[1:]:
        keys = keys.unionByName(p)
    per_key = keys.groupBy("t", "k").agg(F.count(F.lit(1)).alias("c"))
    in_range = F.col("k").between(-(2**31), 2**31 - 1)
    rows = per_key.groupBy("t").agg(
        F.coalesce(F.sum("c"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("c"))), F.lit(0)).alias("null_keys"),
        F.count_if(F.col("k").isNotNull() & (F.col("c") > 1)).alias("repeated_keys"),
        F.count_if(F.col("k").isNotNull() & ~in_range).alias("out_of_range_keys"),
    ).collect()
    found = {r["t"]: {k: int(v) for k, v in r.asDict().items() if k != "t"} for r in rows}
    empty = {"rows": 0, "null_keys": 0, "repeated_keys": 0, "out_of_range_keys": 0}
    return {name: found.get(name, dict(empty)) for name in tables}


def build_dimension(
    source: DataFrame,
    source_key: str,
    nk_col: str,
    id_col: str,
    attributes: Sequence[str],
    load_time: datetime | None,
    table_name: str,
    stats: dict[str, int] | None = None,
) -> Dimension:
    """Validate the natural key, then number rows by it and stamp the load time.

    Any ``created_at`` the source carries is dropped; attributes keep their
    values, NULLs, blanks and case. Raises ``KeyViolation`` if a key is
    NULL, repeated or beyond 32 bits.
    """
    stats = stats or natural_key_stats(source, source_key)
    bad = {k: v for k, v in stats.items() if k != "rows" and v}
    if bad:
        raise KeyViolation(f"{table_name}.{source_key}: {bad}")
    body = source.select(F.col(source_key).cast("int").alias(nk_col), *[F.col(a) for a in attributes])
    numbered = with_dense_ids(body, id_col, order_by=[nk_col], rows=stats["rows"])
    if load_time is not None:
        numbered = numbered.withColumn("created_at", timestamp_literal(load_time))
    return Dimension(numbered, stats["rows"], id_col, nk_col)


# Per loaded dimension: source key, natural key, surrogate id and attributes.
LOADED_DIMENSIONS = {
    "user_type": ("user_type_id", "user_type_nk", "user_type_id", ("user_type_name",)),
    "station": ("station_id", "station_nk", "station_id", ("station_name", "latitude", "longitude")),
    "bike": ("bike_id", "bike_nk", "bike_id", ("type", "model", "purchase_date")),
}


def build_loaded_dimensions(sources: dict[str, DataFrame], load_time: datetime | None) -> dict[str, Dimension]:
    """Validate the natural keys of several source tables in one job, then build their dimensions."""
    stats = natural_key_stats_many({n: (df, LOADED_DIMENSIONS[n][0]) for n, df in sources.items()})
    out = {}
    for name, df in sources.items():
        source_key, nk, id_col, attrs = LOADED_DIMENSIONS[name]
        out[name] = build_dimension(df, source_key, nk, id_col, attrs, load_time, name, stats[name])
    return out


def dim_user_type(source: DataFrame, load_time: datetime | None) -> Dimension:
    return build_loaded_dimensions({"user_type": source}, load_time)["user_type"]


def dim_station(source: DataFrame, load_time: datetime | None) -> Dimension:
    return build_loaded_dimensions({"station": source}, load_time)["station"]


def dim_bike(source: DataFrame, load_time: datetime | None) -> Dimension:
    return build_loaded_dimensions({"bike": source}, load_time)["bike"]


def date_dimension(spark: SparkSession, first: date = CALENDAR_FIRST, last: date = CALENDAR_LAST) -> DataFrame:
    """One row per day from ``first`` to ``last``, with 25 calendar attributes."""
    days = (last - first).days + 1
    d = F.date_add(F.lit(first), F.col("id").cast("int"))
    return spark.range(days).select(d.alias("d")).select(*date_attributes(F.col("d")))


def time_dimension(spark: SparkSession) -> DataFrame:
    """One row per minute of the day (1,440), with 8 clock attributes."""
    return spark.range(CLOCK_MINUTES).select(*time_attributes(F.col("id")))


def lookup(
    df: DataFrame,
    key: Column,
    dim: DataFrame,
    dim_key: str,
    dim_value: str,
    out_col: str,
    dim_rows: int | None,
) -> DataFrame:
    """Left-join ``df`` to ``dim`` on ``key = dim_key`` and add ``dim_value`` as ``out_col``.

    Every row of ``df`` is kept; an unknown or NULL key gives NULL. A
    dimension with a known row count up to the broadcast limit is broadcast.
    A larger one is shuffle-joined; rows with a NULL key are spread over
    many tasks by a salt column, and skewed keys are split by adaptive
    execution.
    """
    # The dimension side has the same columns in every role, so a dimension
    # looked up twice (start and end, start and stop) is broadcast once.
    side = dim.select(F.col(dim_key).alias("__tm_key"), F.col(dim_value).alias("__tm_value"))
    return _left_join(df, key, side, F.lit(True), dim_rows).drop("__tm_key").withColumnRenamed("__tm_value", out_col)


def _left_join(df: DataFrame, key: Column, side: DataFrame, also: Column, rows: int | None) -> DataFrame:
    """``df`` with the columns of ``side`` whose ``__tm_key`` equals ``key`` and for which ``also`` holds."""
    if fits_broadcast(df.sparkSession, rows):
        return df.join(F.broadcast(side), (key == side["__tm_key"]) & also, "left")
    # A NULL key matches nothing but would hash every such row to one task.
    # A second join column spreads them: 0 for present keys, and for NULL
    # keys one of NULL_KEY_SPREAD values hashed from the row (the same for a
    # re-run task, whatever the order of its rows); the dimension side is 0.
    spread = F.pmod(F.xxhash64(*df.columns), F.lit(NULL_KEY_SPREAD)).cast("bigint")
    keyed = df.withColumn("__tm_spread", F.when(key.isNull(), spread).otherwise(F.lit(0)))
    salted = side.withColumn("__tm_salt", F.lit(0).cast("bigint"))
    cond = (key == salted["__tm_key"]) & (F.col("__tm_spread") == salted["__tm_salt"]) & also
    return keyed.join(salted, cond, "left").drop("__tm_spread", "__tm_salt")


def lookup_as_of(
    df: DataFrame, key: Column, date_id: Column, history: DataFrame, nk_col: str, columns: Mapping[str, str], rows: int | None
) -> DataFrame:
    """Left-join ``df`` to the row of ``history`` that was valid for ``key`` on a day, and add its ``columns`` under new names.

    ``date_id`` is the day as yyyymmdd. A history row is valid from ``valid_from`` until the day
    before ``valid_to``, or on if that is NULL; rows of one key don't overlap (``check_history``).
    Every row of ``df`` is kept; without a valid row, key or day it gets NULLs. Sizes and skew are
    handled as in ``lookup``: only a history of known, small size is broadcast.
    """
    def day(column: str) -> Column:
        return F.year(column) * 10_000 + F.month(column) * 100 + F.day(column)

    side = history.select(
        F.col(nk_col).alias("__tm_key"), day("valid_from").alias("__tm_from"), day("valid_to").alias("__tm_to"),
        *[F.col(c).alias(f"__tm_{c}") for c in columns],
    )
    valid = (F.col("__tm_from") <= date_id) & (F.col("__tm_to").isNull() | (date_id < F.col("__tm_to")))
    joined = _left_join(df, key, side, valid, rows).drop("__tm_key", "__tm_from", "__tm_to")
    return joined.withColumnsRenamed({f"__tm_{c}": name for c, name in columns.items()})


def check_history(history: DataFrame, nk_col: str) -> None:
    """Raise ``KeyViolation`` if two rows of a key are valid on the same day, which would double its facts."""
    following = F.lead("valid_from").over(Window.partitionBy(nk_col).orderBy("valid_from"))
    twice = history.where("valid_to IS NULL OR valid_to > valid_from").select(nk_col, "valid_to", following.alias("next"))
    found = twice.where("next IS NOT NULL AND (valid_to IS NULL OR valid_to > next)").limit(5).collect()
    if found:
        raise KeyViolation(f"{nk_col}: rows valid at the same time, e.g. {[tuple(r) for r in found]}")
