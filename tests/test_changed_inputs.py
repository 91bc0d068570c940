"""Inputs that differ from the usual ones: other headers and columns, more files, broken keys."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripmart.functions.parsing import int32_from_text, is_layout_timestamp, local_timestamp_from_text
from tripmart.operators.checks import check_foreign_keys, fact_foreign_keys
from tripmart.operators.schema import SchemaViolation, conform_schema, stamp_ingest_time
from tripmart.operators.trips import combine_trips
from tripmart.plans import inputs, star
from tripmart.plans.incremental import merge_dimension
from tripmart.sources.tables import align_trip_columns, read_table

SRC = "sf0.001"


def trips(spark, name="trips_2020"):
    return read_table(spark, data_dir(SRC), name)


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_headers_with_blanks_and_missing_columns(spark):
    usual = trips(spark)
    blanks = usual.withColumnsRenamed({c: c.replace("_", " ") for c in usual.columns})
    assert "start station id" in blanks.columns
    assert sorted_rows(align_trip_columns(blanks)) == sorted_rows(usual)
    with pytest.raises(ValueError, match="bikeid"):
        align_trip_columns(usual.drop("bikeid"))


def test_rows_of_two_files_stay_apart_with_one_stamp(spark):
    load = datetime(2024, 1, 1)
    file = stamp_ingest_time(trips(spark), load)
    assert combine_trips([file, file]).count() == 2 * combine_trips([file]).count()


def test_final_line_breaks_are_not_read(spark):
    df = spark.createDataFrame([("600\n", "2020-01-01 10:00:00.1234\n")], "n string, t string")
    row = df.select(int32_from_text("n"), local_timestamp_from_text("t"), is_layout_timestamp("t")).first()
    assert tuple(row) == (None, None, False)


def test_unknown_station_column_is_refused(spark):
    station = read_table(spark, data_dir(SRC), "station").withColumnRenamed("station_id", "station_nk")
    with pytest.raises(SchemaViolation):
        conform_schema(station.withColumn("capacity", F.lit(1)), inputs.STATION_TARGET_SPEC)


def test_every_foreign_key_reports_its_orphan(spark):
    dims = star.star_dimensions(spark, data_dir(SRC))
    keys = ("start_station_id", "end_station_id", "bike_id", "user_type_id", "start_date", "stop_date", "start_time", "stop_time")
    rows = [(i + 1, *[-7 if i == j else None for j in range(8)]) for i in range(9)]
    fact = spark.createDataFrame(rows, "trip_id long, " + ", ".join(f"{k} long" for k in keys))
    usage = spark.createDataFrame([(1, -7), (2, None)], "usage_id long, bike_id long")
    found = {(r.fact_table, r.fk_column, int(r.fk_value), r.row_id) for r in check_foreign_keys(fact_foreign_keys(fact, usage, dims)).collect()}
    assert found == {("fact_trip_data", k, -7, i + 1) for i, k in enumerate(keys)} | {("fact_bike_usage", "bike_id", -7, 1)}


def test_upsert_keeps_other_columns(spark):
    old = spark.createDataFrame([(1, 5, "a", datetime(2020, 1, 1))], "id long, nk int, name string, created_at timestamp_ntz")
    new = spark.createDataFrame([(5, "b"), (6, "c")], "nk int, name string")
    rows = sorted(merge_dimension(old, new, "nk", "id", ["name"]).collect())
    assert [tuple(r)[:3] for r in rows] == [(1, 5, "b"), (2, 6, "c")]
    assert rows[0].created_at == datetime(2020, 1, 1) and rows[1].created_at is not None


def test_distinct_bikes_of_small_stations(spark):
    from tripmart.operators.reports import distinct_bikes_approx

    fact = spark.range(300 * 99).selectExpr("id div 99 AS start_station_id", "hash(id) % 1000000 * 7 + id AS bike_id")
    exact = fact.groupBy("start_station_id").agg(F.countDistinct("bike_id").alias("n"))
    off = distinct_bikes_approx(fact).join(exact, "start_station_id").where("abs(approx_bikes - n) > 1")
    assert off.count() == 0
