"""Profiles merged from summaries of single files, against full scans."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir, rows_of
from tripmart.operators.profiling import PROFILE_COLUMNS, merged_profile, profile_table, valid_date
from tripmart.plans import inputs
from tripmart.sources.snapshots import Tables
from tripmart.sources.tables import INPUT_TABLES, read_table


@pytest.mark.parametrize("source", ["sf0.001", "odd"])
def test_same_profile_as_full_scans(spark, source):
    got = inputs.stored_profile(spark, data_dir(source)).collect()
    assert rows_of(spark.createDataFrame(got).select(*PROFILE_COLUMNS)) == rows_of(inputs.source_profile(spark, data_dir(source)))
    estimates = {(r.table_name, r.column_name): r.distinct_estimate for r in got}
    for table in INPUT_TABLES:
        df = read_table(spark, data_dir(source), table)
        for column in df.columns[:4]:
            exact = df.select(column).where(f"`{column}` IS NOT NULL").distinct().count()
            assert abs(estimates[table, column] - exact) <= 0.1 * exact


def test_only_new_files_are_read(spark, tmp_path, monkeypatch):
    path, tables = str(tmp_path / "bike"), Tables(spark, str(tmp_path / "profiles"))
    check = {"day": valid_date}
    read = []
    summaries = inputs.profiling.file_summaries
    monkeypatch.setattr(inputs.profiling, "file_summaries", lambda df, *a: read.append(df.count()) or summaries(df, *a))
    parts = [[(1, "2020-01-01"), (2, None)], [(3, "2020-02-30"), (None, "2020-01-01"), (5, "x")], []]
    for part in parts:
        spark.createDataFrame(part, "bike_id int, day string").coalesce(1).write.mode("append").parquet(path)
        got = inputs.update_profile(tables, "bike", path, check)
        want = profile_table(spark.read.parquet(path), "bike", check)
        assert rows_of(got, PROFILE_COLUMNS) == rows_of(want, PROFILE_COLUMNS)
    assert read[:2] == [2, 3] and sum(read) == 5
    seen = len(read)
    again = inputs.update_profile(tables, "bike", path, check)
    assert rows_of(again, PROFILE_COLUMNS) == rows_of(want, PROFILE_COLUMNS) and len(read) == seen
    spark.createDataFrame([(9, "2021-01-01")], "bike_id int, day string").write.mode("overwrite").parquet(path)
    assert {r.row_count for r in inputs.update_profile(tables, "bike", path, check).collect()} == {1}
    assert merged_profile(tables.read("profiles/bike").limit(0), "bike").count() == 0
