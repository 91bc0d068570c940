"""Physical plans: filters and column lists reach the scan, lookups are broadcast, no Python runs."""

from __future__ import annotations

import re

from tests.conftest import data_dir
from tripmart.plans import inputs, star

SRC = "sf0.01"


def formatted(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def nodes(text: str, name: str) -> int:
    """Operators of a formatted plan with this name (each has one numbered detail section)."""
    return len(re.findall(rf"^\(\d+\) {name}\b", text, re.M))


def hash_shuffles(text: str) -> int:
    return text.count("Arguments: hashpartitioning(")


def test_trip_fact_plan(spark, capsys):
    fact, _ = star.fact_and_dimensions(spark, data_dir(SRC))
    text = formatted(fact, capsys)
    assert nodes(text, "BroadcastHashJoin") == 8
    assert nodes(text, "SortMergeJoin") == 0
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "PushedFilters: [IsNotNull(usertype), EqualTo(usertype,Subscriber)]" in text
    assert hash_shuffles(text) == 1


def test_scans_are_pruned_and_filtered(spark, capsys):
    src = data_dir(SRC)
    cols = formatted(inputs.scan_columns(spark, src), capsys)
    assert "ReadSchema: struct<station_id:bigint,station_name:string>" in cols
    filt = formatted(inputs.scan_filtered(spark, src), capsys)
    assert "EqualTo(type,classic)" in filt
    weekday = formatted(star.trips_by_weekday(spark, src), capsys)
    assert "postal_code" in weekday  # de-duplication needs every column
    flows = formatted(star.station_flows(spark, src), capsys)
    assert hash_shuffles(flows) == 2


def test_reports_aggregate_partially_before_shuffle(spark, capsys):
    text = formatted(star.trips_by_weekday(spark, data_dir(SRC)), capsys)
    assert "partial_count" in text and "partial_sum" in text
