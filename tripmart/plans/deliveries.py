"""Jobs over trip files as they are delivered: a profile of each, and a trip fact from files of either layout."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import profiling
from tripmart.operators.trips import FACT_COLUMNS, StarDimensions, delivered_trip_facts, number_trip_fact
from tripmart.plans.refresh import START_MONTH, Clock
from tripmart.session import new_work_dir, now
from tripmart.sources.snapshots import Tables
from tripmart.sources.tables import read_trip_files, with_plain_headers

TIME_CHECKS = {c: profiling.valid_layout_timestamp for c in ("starttime", "stoptime")}
_PROFILES = "deliveries/"


def profile_deliveries(tables: Tables, files: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each of the delivered ``files`` and compare all deliveries profiled so far.

    Only the given files are read. One delivered again under its name replaces its earlier profile.
    """
    with tables.load() as load:
        for name, df in files.items():
            load.replace(profiling.delivery_summary(df, TIME_CHECKS), _PROFILES + name)
    stored = [name for name in tables.tables if name.startswith(_PROFILES)]
    return profiling.compared_deliveries({name.removeprefix(_PROFILES): tables.read(name) for name in stored})


def delivery_profiles(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rows, missing and valid shares and distinct values per column of each yearly trip file and of both.

    ``root``, the folder of the stored profiles, defaults to a fresh one under the checkpoint root."""
    return profile_deliveries(Tables(spark, root or new_work_dir(spark, "deliveries")), read_trip_files(spark, source_dir))


def load_trip_fact(tables: Tables, files: Mapping[str, DataFrame], dims: StarDimensions, clock: Clock = now) -> DataFrame:
    """Write the trip fact of the delivered ``files``, each in the older or the newer layout.

    The stored fact also names each trip's ``source_file``. Returns it without ids and load stamp."""
    facts = delivered_trip_facts({name: with_plain_headers(df) for name, df in files.items()}, dims)
    with tables.load() as load:
        load.replace(number_trip_fact(facts, clock()), "warehouse/fact_trip_data", START_MONTH)
    return tables.read("warehouse/fact_trip_data").select("source_file", *FACT_COLUMNS)
