"""Incremental maintenance: merge a source into a dimension, and a re-delivered file into the trip fact.

Both keep existing surrogate ids, so facts that point at them stay valid,
and both number new rows after the current maximum id.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.operators.dimensions import KeyViolation, natural_key_stats
from tripmart.operators.keys import with_dense_ids
from tripmart.operators.schema import stamp_ingest_time, timestamp_literal
from tripmart.operators.trips import (
    FACT_COLUMNS, StarDimensions, changed_trip_facts, number_trip_fact, row_digest,
)
from tripmart.plans.refresh import START_MONTH, Clock, WarehouseLayout, publish, source_label, staging_table
from tripmart.plans.upkeep import stored_dimensions
from tripmart.session import materialize, now
from tripmart.sources.audit import AuditLog
from tripmart.sources.snapshots import Tables


def merge_dimension(
    existing: DataFrame, source: DataFrame, nk_col: str, id_col: str, attributes: Sequence[str], source_key: str | None = None
) -> DataFrame:
    """Upsert ``source`` into ``existing`` by natural key.

    Known keys keep their id and take the source's attribute values
    (NULLs included); new keys get ids after the current maximum, in
    ascending key order; keys absent from the source stay as they were.
    Other columns of the dimension are kept; in new rows ``created_at`` is the
    load time and the rest is NULL.
    Merging the same source twice gives the same result as once.
    """
    key = source_key or nk_col
    stats = natural_key_stats(source, key)
    bad = {k: v for k, v in stats.items() if k != "rows" and v}
    if bad:
        raise KeyViolation(f"{key}: {bad}")
    src = source.select(F.col(key).cast("int").alias(nk_col), *[F.col(a).alias(f"__s_{a}") for a in attributes])
    src = src.withColumn("__in_src", F.lit(True))
    others = [c for c in existing.columns if c not in (id_col, nk_col, *attributes)]
    old = existing.select(id_col, nk_col, *attributes, *others)
    kept = old.join(src, nk_col, "left").select(
        id_col, nk_col,
        *[F.when(F.col("__in_src"), F.col(f"__s_{a}")).otherwise(F.col(a)).alias(a) for a in attributes],
        *others,
    )
    top = existing.agg(F.max(id_col)).first()[0] or 0
    new = src.join(old.select(nk_col), nk_col, "left_anti").select(
        nk_col, *[F.col(f"__s_{a}").alias(a) for a in attributes]
    )
    numbered = with_dense_ids(new, "__n", order_by=[nk_col]).select(
        (F.col("__n") + F.lit(top)).cast("bigint").alias(id_col), nk_col, *attributes,
        *[(timestamp_literal(now()) if c == "created_at" else F.lit(None)).cast(existing.schema[c].dataType).alias(c)
          for c in others],
    )
    return kept.unionByName(numbered)


STATION_ATTRIBUTES = ("station_name", "latitude", "longitude")


def upsert_station_dimension(tables: Tables, name: str, station: DataFrame) -> DataFrame:
    """Merge the station source table into the station dimension stored as ``name``."""
    merged = merge_dimension(tables.read(name), station, "station_nk", "station_id", STATION_ATTRIBUTES, "station_id")
    with tables.load() as load:
        load.replace(merged, name)
    return tables.read(name)


def _first_copies(touched: DataFrame, buckets: int) -> DataFrame:
    """Trip ids of the first ``__drop`` copies of each content in ``touched``.

    Copies of one content are spread over ``buckets`` buckets by trip id;
    each bucket is ranked on its own and the per-bucket counts (one row per
    content and bucket) give each bucket's offset, so even a content with a
    third of all rows is ranked by many tasks.
    """
    b = touched.withColumn("__b", F.pmod(F.col("trip_id"), F.lit(buckets)))
    local = F.row_number().over(Window.partitionBy("__key", "__b").orderBy("trip_id"))
    ranked = b.withColumn("__local", local)
    sizes = b.groupBy("__key", "__b").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("__key").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col("__key").alias("__okey"), F.col("__b").alias("__ob"), F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off")
    )
    joined = ranked.join(offsets, F.col("__key").eqNullSafe(F.col("__okey")) & (F.col("__b") == F.col("__ob")))
    return joined.where(F.col("__off") + F.col("__local") <= F.col("__drop")).select(F.col("trip_id").alias("__tid"))


def _expand_copies(positive: DataFrame, chunk: int = 100_000) -> DataFrame:
    """One row per added copy: ``__delta`` copies of each content.

    A large count is first cut into chunks that are spread over tasks, and
    each chunk is expanded where it lands, so no task makes all copies of
    one content."""
    chunks = positive.select(
        *FACT_COLUMNS, "__delta",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("__delta") - 1) / chunk).cast("int"))).alias("__chunk"),
    ).repartition("__chunk", *FACT_COLUMNS)
    size = F.least(F.lit(chunk), F.col("__delta") - F.col("__chunk") * chunk).cast("int")
    return chunks.select(*FACT_COLUMNS, F.explode(F.sequence(F.lit(1), size)).alias("__copy")).drop("__copy")


def trip_differences(previous: DataFrame, delivered: DataFrame, dims: StarDimensions) -> DataFrame:
    """Fact contents of which a new delivery of a trip file has more or fewer copies, and how many (``__delta``).

    Both deliveries turn into fact rows the way the full build does: qualifying
    rows, distinct within the file, looked up.
    """
    changed = changed_trip_facts(previous, delivered, dims)
    return changed.groupBy(*FACT_COLUMNS).agg(F.sum("change").alias("__delta")).where(F.col("__delta") != 0)


def apply_differences(fact: DataFrame, delta: DataFrame, top: int, load_time: datetime, buckets: int = 64) -> DataFrame:
    """``fact`` without surplus copies (which of the identical ones is open) and with the new ones.

    New trips get ids after ``top``; the others keep their ids and stamps.
    """
    digest = row_digest(FACT_COLUMNS)
    removals = delta.where(F.col("__delta") < 0).withColumns({c: F.col(c).cast(fact.schema[c].dataType) for c in FACT_COLUMNS})
    rem = removals.select(*[c.alias(n) for n, c in digest.items()], (-F.col("__delta")).alias("__drop"))
    # Written once, as the copies are both ranked and counted.
    touched = materialize(
        fact.select("trip_id", *[c.alias(n) for n, c in digest.items()]).join(rem, list(digest))
        .select("trip_id", F.struct(*digest).alias("__key"), "__drop")
    )
    dropped = _first_copies(touched, buckets)
    kept = fact.join(dropped, F.col("trip_id") == F.col("__tid"), "left_anti")
    added = number_trip_fact(_expand_copies(delta.where(F.col("__delta") > 0)), load_time).select(
        (F.col("trip_id") + F.lit(top)).alias("trip_id"), *FACT_COLUMNS, "created_at"
    )
    return kept.select("trip_id", *FACT_COLUMNS, "created_at").unionByName(added)


def adjust_usage(usage: DataFrame, delta: DataFrame, load_time: datetime) -> DataFrame:
    """Per-bike usage after the trips of ``delta`` came or went, without reading the fact.

    Bikes keep their ``usage_id``, and their stamp if nothing changed; new ones get
    ids after the highest, and bikes without a trip left have no row.
    """
    change = delta.groupBy(F.col("bike_id").alias("__bike")).agg(
        F.sum("__delta").alias("__trips"), F.sum(F.col("__delta") * F.col("trip_duration")).alias("__seconds")
    )
    total = {"trip_count": "__trips", "total_duration": "__seconds"}
    after = usage.join(change, F.col("bike_id").eqNullSafe(F.col("__bike")), "full").select(
        "usage_id", F.coalesce("bike_id", "__bike").alias("bike_id"),
        *[(F.coalesce(c, F.lit(0)) + F.coalesce(d, F.lit(0))).cast("bigint").alias(c) for c, d in total.items()],
        F.when(F.col("__trips").isNull(), F.col("created_at")).otherwise(timestamp_literal(load_time)).alias("created_at"),
    ).where("trip_count > 0")
    top = usage.agg(F.max("usage_id")).first()[0] or 0
    new = with_dense_ids(after.where("usage_id IS NULL").drop("usage_id"), "usage_id")
    return after.where("usage_id IS NOT NULL").unionByName(new.withColumn("usage_id", F.col("usage_id") + F.lit(top)))


def merge_trip_file(
    spark: SparkSession, layout: WarehouseLayout, audit: AuditLog, file: str, delivered: DataFrame, clock: Clock = now
) -> DataFrame:
    """Apply a new delivery of the trip file ``file`` (``trips_2020``) to a stored warehouse; returns the trip fact.

    The new file is compared with its staged copy. Only the months in which trips came
    or went are rewritten, the usage fact is adjusted by the difference, and the staged file,
    the trip fact and the usage fact change together. The same delivery again changes no trip.
    """
    tables, staged = layout.open(spark), staging_table(file)
    fact, usage = "warehouse/fact_trip_data", "warehouse/fact_bike_usage"
    load, stamp = tables.load(), clock()
    load.replace(stamp_ingest_time(delivered, stamp), f"staging/{staged}")
    dims = stored_dimensions(tables)
    delta = materialize(trip_differences(tables.read(f"staging/{staged}"), load.read(f"staging/{staged}"), dims))
    months = [r[0] for r in delta.select(F.expr(f"coalesce(int({START_MONTH}), 0)")).distinct().collect()]
    changed = {staged: source_label(file)}
    if months:
        top = tables.read(fact).agg(F.max("trip_id")).first()[0] or 0
        load.replace_parts(apply_differences(tables.read(fact, months), delta, top, stamp), fact, START_MONTH, months)
        load.replace(adjust_usage(tables.read(usage), delta, stamp), usage)
        changed |= {"fact_trip_data": "staging", "fact_bike_usage": "warehouse"}
    try:
        publish(load, audit, changed)
    finally:
        audit.flush()
    return tables.read(fact)
