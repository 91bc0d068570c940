"""Staging and warehouse refreshes: tables, audit trail, reruns, failures and partitioned reads."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tripmart.plans import refresh, star

SRC = "sf0.001"


def test_cascade_reload(spark):
    stats = {r.table_name: tuple(r)[1:] for r in refresh.run_load_cascade(spark, data_dir(SRC)).collect()}
    bikes = spark.read.parquet(data_dir(SRC) + "/bike.parquet").count()
    assert stats["dim_bike"] == (bikes, 1, bikes)
    assert stats["fact_trip_data"] == (0, None, None) and stats["fact_bike_usage"] == (0, None, None)
    assert stats["dim_station"] == (640, 1, 640)


def test_month_slice_reads_one_partition(spark, capsys):
    src = data_dir(SRC)
    month = star.month_slice_read(spark, src)
    month.explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(year#" in plan and "(year#" in plan and "= 2020)" in plan and "= 7)" in plan
    fact = star.trip_fact(spark, src).where("year = '2020' AND month = '7'")
    cols = [c for c in month.columns if c not in ("trip_id", "created_at")]
    assert sorted(map(tuple, month.select(*cols).collect()), key=str) == sorted(map(tuple, fact.select(*cols).collect()), key=str)
