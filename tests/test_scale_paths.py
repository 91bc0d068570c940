"""The paths taken for large dimensions give the same results as the small-table paths.

At test size every dimension is broadcast and numbered in one task; here
both limits are set to zero so the shuffled lookup (NULL keys kept apart)
and the distributed numbering run instead.
"""

from __future__ import annotations

import re

from tests.conftest import data_dir
from tripmart.operators import dimensions, keys
from tripmart.operators.keys import with_file_row_ids
from tripmart.operators.trips import FACT_COLUMNS, combine_trips, row_digest, trip_fact_rows, unique_trip_facts
from tripmart.plans import star
from tripmart.sources.tables import read_table


def multiset(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_large_dimension_paths_match(spark, monkeypatch):
    src = data_dir("odd")
    small_fact, small_dims = star.fact_and_dimensions(spark, src)
    expected_fact = multiset(small_fact)
    expected_bikes = multiset(small_dims.bike.frame.drop("created_at"))
    small_flows = star.station_flows(spark, src)
    small_flows = spark.createDataFrame(small_flows.collect(), small_flows.schema)
    monkeypatch.setattr(keys, "SMALL_ROWS", 0)
    spark.conf.set(dimensions.BROADCAST_ROWS_SETTING, "0")
    try:
        big_fact, big_dims = star.fact_and_dimensions(spark, src)
        assert multiset(big_dims.bike.frame.drop("created_at")) == expected_bikes
        assert multiset(big_fact) == expected_fact
        assert multiset(star.station_flows(spark, src)) == multiset(small_flows)
    finally:
        spark.conf.unset(dimensions.BROADCAST_ROWS_SETTING)


def test_trip_repeats_are_removed_by_narrow_rows(spark, capsys):
    for folder in ("odd", "sf0.001"):
        src = data_dir(folder)
        dims = star.star_dimensions(spark, src)
        files = [read_table(spark, src, t) for t in ("trips_2019", "trips_2020")]
        for columns in (FACT_COLUMNS, ("bike_id",)):
            want = trip_fact_rows(combine_trips(files), dims, columns)
            got = unique_trip_facts(files, dims, columns)
            assert got.columns == want.columns and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    capsys.readouterr()
    got.explain("formatted")
    exchanged = re.findall(r"Exchange\nInput \[(\d+)\]", capsys.readouterr().out)
    assert exchanged and max(map(int, exchanged)) <= 4


def test_digest_tells_nulls_apart(spark):
    rows = [("a", None), (None, "a"), ("a", "a"), ("", "a"), (None, None), ("", None), ("aa", ""), ("", "aa")]
    df = spark.createDataFrame(rows * 2, "x string, y string")
    for digest in row_digest(df.columns).values():
        assert df.select(digest).distinct().count() == len(rows)


def test_ids_of_file_rows(spark, tmp_path):
    spark.range(1000).repartition(7).write.parquet(str(tmp_path / "t"))
    df = spark.read.parquet(str(tmp_path / "t"))
    ids = {r.id: r.row_id for r in with_file_row_ids(df, "row_id").collect()}
    assert sorted(ids.values()) == list(range(1, 1001))
    third = with_file_row_ids(df, "row_id").where("id % 3 = 0").collect()
    assert len(third) == 334 and all(ids[r.id] == r.row_id for r in third)
