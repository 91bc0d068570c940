"""The merge of a re-delivered trip file, and its pieces that spread large groups of identical rows over tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripmart.operators.trips import FACT_COLUMNS, combine_trips, filter_trips, trip_fact_rows
from tripmart.plans import incremental, star
from tripmart.plans.incremental import _expand_copies, _first_copies
from tripmart.sources.tables import read_table


def test_expand_copies_in_chunks(spark):
    cols = ", ".join(f"{c} string" for c in FACT_COLUMNS)
    rows = [tuple(["a"] * len(FACT_COLUMNS)), tuple(["b"] * len(FACT_COLUMNS))]
    df = spark.createDataFrame(rows, cols).withColumn("__delta", F.when(F.col("year") == "a", 10).otherwise(3))
    out = _expand_copies(df, chunk=3)
    assert {tuple(r) for r in out.groupBy("year").count().collect()} == {("a", 10), ("b", 3)}


def test_first_copies_across_buckets(spark):
    # 25 copies of one content and 4 of another; drop 17 and 4 of them.
    rows = [(i, "x", 17) for i in range(1, 26)] + [(100 + i, "y", 4) for i in range(4)]
    touched = spark.createDataFrame(rows, "trip_id bigint, __key string, __drop int")
    dropped = {r[0] for r in _first_copies(touched, buckets=4).collect()}
    assert len([t for t in dropped if t < 100]) == 17
    assert {t for t in dropped if t >= 100} == {100, 101, 102, 103}


def test_deliveries_are_compared_in_one_pass(spark):
    src = data_dir("sf0.001")
    dims = star.star_dimensions(spark, src)
    trips = filter_trips(read_table(spark, src, "trips_2020")).distinct().limit(30)
    rows = trips.collect()
    # Made up for the test: two trips are withdrawn, one becomes longer, one is repeated, and one differs only in a rider's detail.
    longer = rows[2].asDict() | {"tripduration": "99999"}
    rider = rows[3].asDict() | {"birth_year": "1900"}
    new = [longer, rider, *[r.asDict() for r in rows[4:]], rows[5].asDict()]
    old, new = spark.createDataFrame(rows, trips.schema), spark.createDataFrame(new, trips.schema)
    delta = incremental.trip_differences(old, new, dims)
    assert sorted(r["__delta"] for r in delta.collect()) == [-1, -1, -1, 1]
    assert "FullOuter" not in delta._jdf.queryExecution().toString()


def usage_of(rows):
    return sorted(map(str, rows.select("bike_id", "trip_count", "total_duration").collect()))
