"""Streaming jobs over trip files split into many appended parts equal their batch results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripmart.functions.parsing import int32_from_text, local_timestamp_from_text
from tripmart.operators.trips import filter_trips
from tripmart.plans import star
from tripmart.sources.tables import TRIP_COLUMNS, TRIP_FILES, read_trip_files, tagged_trips
from tripmart.streaming import trip_streams as ts

SRC = "sf0.001"


@pytest.fixture(scope="module")
def parts(spark, tmp_path_factory):
    """Each trip file written as 6 parts; returns (folder, stream sources)."""
    root = tmp_path_factory.mktemp("stream-input")
    files = read_trip_files(spark, data_dir(SRC))
    sources = []
    for name, df in files.items():
        df.repartition(6).write.parquet(str(root / name))
        sources.append(ts.StreamSource(name, str(root / name)))
    schemas = {n: df.schema for n, df in files.items()}
    return sources, schemas, files


def run(spark, tmp_path, sources, schemas, build, complete, max_files=1):
    stream = ts.tagged_stream(spark, sources, schemas, max_files=max_files)
    table, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    ts.run_to_table(build(stream), table, ckpt, complete)
    return spark.read.parquet(table)


def same(a, b):
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_hourly_counts(spark, tmp_path, parts):
    sources, schemas, files = parts
    got = run(spark, tmp_path, sources, schemas, ts.hourly_counts, True)
    t = tagged_trips(files)
    s = local_timestamp_from_text("starttime")
    want = t.where(s.isNotNull()).groupBy(F.window(s, "1 hour").start.alias("window_start")).agg(
        F.count("*").alias("trip_rows"),
        F.coalesce(F.sum(int32_from_text("tripduration").cast("bigint")), F.lit(0)).alias("duration_sum"))
    same(got.select("window_start", "trip_rows", "duration_sum"), want)


def test_dedup_across_batches(spark, tmp_path, parts):
    sources, schemas, files = parts
    got = run(spark, tmp_path, sources, schemas, ts.distinct_trips, False)
    same(got.select("source_file", *TRIP_COLUMNS), tagged_trips(files).distinct())


def test_station_totals_survive_restart(spark, tmp_path, parts):
    sources, schemas, files = parts
    first, rest = sources[:1], sources
    table, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    ts.run_to_table(ts.station_totals(ts.tagged_stream(spark, first, schemas, 2)), table, ckpt, True)
    ts.run_to_table(ts.station_totals(ts.tagged_stream(spark, first, schemas, 2)), table, ckpt, True)
    once = spark.read.parquet(table)
    want = filter_trips(files[TRIP_FILES[0]]).groupBy(int32_from_text("start_station_id").alias("k")).agg(
        F.count("*").alias("d"), F.sum(int32_from_text("tripduration").cast("bigint")).alias("s"))
    same(once, want)


def test_incremental_ingest_equals_trip_fact(spark, tmp_path, parts):
    sources, schemas, _ = parts
    dims = star.star_dimensions(spark, data_dir(SRC))
    got = run(spark, tmp_path, sources, schemas, lambda s: ts.fact_increments(s, dims), False)
    fact, _ = star.fact_and_dimensions(spark, data_dir(SRC))
    same(got.drop("source_file"), fact)
    assert set(r[0] for r in got.select("source_file").distinct().collect()) == set(TRIP_FILES)


def test_sources_follow_table_layout(spark, tmp_path):
    src = data_dir(SRC)
    single = ts.table_sources(spark, src)
    assert [(s.folder, s.glob) for s in single] == [(src, f"{n}.parquet") for n in TRIP_FILES]
    folder = tmp_path / "tables"
    for n, df in read_trip_files(spark, src).items():
        df.repartition(3).write.parquet(str(folder / f"{n}.parquet"))
    split = ts.table_sources(spark, str(folder))
    assert all(s.glob is None and s.folder.endswith(f"{s.name}.parquet") for s in split)
    got = ts.run_trip_stream_dedup(spark, str(folder))
    same(got, tagged_trips(read_trip_files(spark, src)).distinct())


def test_incremental_ingest_with_shuffled_lookups(spark, tmp_path, parts):
    from tripmart.operators import dimensions

    sources, schemas, _ = parts
    dims = star.star_dimensions(spark, data_dir(SRC))
    spark.conf.set(dimensions.BROADCAST_ROWS_SETTING, "0")
    try:
        got = run(spark, tmp_path, sources, schemas, lambda s: ts.fact_increments(s, dims), False, max_files=2)
        fact, _ = star.fact_and_dimensions(spark, data_dir(SRC))
        same(got.drop("source_file"), fact)
    finally:
        spark.conf.unset(dimensions.BROADCAST_ROWS_SETTING)
