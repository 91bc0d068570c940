"""Dimensions that keep their past: a changed row is closed and a new one opened."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.dimensions import Dimension, KeyViolation, check_history, natural_key_stats
from tripmart.operators.keys import with_dense_ids
from tripmart.operators.trips import FACT_COLUMNS, unique_trip_facts
from tripmart.plans.incremental import STATION_ATTRIBUTES
from tripmart.plans.star import star_dimensions
from tripmart.sources.snapshots import Tables
from tripmart.sources.tables import read_trip_files


def apply_delivery(
    history: DataFrame, delivered: DataFrame, nk_col: str, id_col: str, attributes: Sequence[str], day: date
) -> DataFrame:
    """The history after the full delivery of ``day``.

    A row is current while its ``valid_to`` is NULL. Current rows whose
    ``attributes`` all equal the delivered ones (NULL equals NULL) stay as they
    are; the others get ``day`` as ``valid_to``, also when their key is no
    longer delivered. Changed and new keys get a current row from ``day``, with
    ids after the highest one, in ascending key order. The same delivery again
    changes nothing. Deliveries come in the order of their days.
    """
    bad = {k: v for k, v in natural_key_stats(delivered, nk_col).items() if k != "rows" and v}
    if bad:
        raise KeyViolation(f"{nk_col}: {bad}")
    fresh = delivered.select(nk_col, *[F.col(a).alias(f"__tm_{a}") for a in attributes], F.lit(True).alias("__tm_in"))
    same = reduce(lambda x, y: x & y, [F.col(a).eqNullSafe(F.col(f"__tm_{a}")) for a in attributes], F.col("__tm_in"))
    ended = F.col("valid_to").isNull() & ~F.coalesce(same, F.lit(False))
    kept = (
        history.join(fresh, nk_col, "left")
        .withColumn("valid_to", F.when(ended, F.lit(day)).otherwise(F.col("valid_to")))
        .select(*history.columns)
    )
    opened = delivered.select(nk_col, *attributes).join(kept.where("valid_to IS NULL").select(nk_col), nk_col, "left_anti")
    top = history.agg(F.max(id_col)).first()[0] or 0
    numbered = with_dense_ids(opened, id_col, order_by=[nk_col]).withColumns({
        id_col: F.col(id_col) + F.lit(top), "valid_from": F.lit(day), "valid_to": F.lit(None).cast("date"),
    })
    return kept.unionByName(numbered)


def update_station_history(tables: Tables, name: str, station: DataFrame, day: date) -> DataFrame:
    """Apply the station table delivered on ``day`` to the station history stored as ``name``."""
    delivered = station.select(F.col("station_id").cast("int").alias("station_nk"), *STATION_ATTRIBUTES)
    with tables.load() as load:
        load.replace(apply_delivery(tables.read(name), delivered, "station_nk", "station_id", STATION_ATTRIBUTES, day), name)
    return tables.read(name)


#: The trip fact's columns with the station names of the day.
DATED_COLUMNS = tuple(
    name for c in FACT_COLUMNS for name in ((c, c.replace("_id", "_name")) if c.endswith("_station_id") else (c,))
)


def trip_fact_as_of(spark: SparkSession, source_dir: str, history: DataFrame) -> DataFrame:
    """The trips of the fact with ids and names of the station rows that were valid when each trip started.

    Renaming or moving a station later changes no earlier trip. ``history`` is as ``update_station_history`` leaves it.
    """
    check_history(history, "station_nk")
    stations = Dimension(history, history.count(), "station_id", "station_nk", dated=True)
    dims = replace(star_dimensions(spark, source_dir), station=stations)
    return unique_trip_facts(list(read_trip_files(spark, source_dir).values()), dims, DATED_COLUMNS)
