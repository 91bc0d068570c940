"""Station history, purge and reconciliation on small made-up or stored tables."""

from __future__ import annotations

from datetime import date

import pytest
from tripmart.operators.dimensions import KeyViolation, check_history
from tripmart.plans.history import apply_delivery

OLD, DAY = date(2019, 1, 1), date(2020, 1, 1)
ROW = "station_id bigint, station_nk int, station_name string, valid_from date, valid_to date"


def test_history_closes_changed_and_missing_rows(spark):
    # Made up for the test: a closed row, an unchanged one with no name, a changed and a missing station.
    past = [(1, 7, "a", OLD, DAY), (2, 8, None, OLD, None), (3, 9, "c", OLD, None), (4, 10, "d", OLD, None)]
    now = [(7, "a"), (8, None), (9, None), (11, "e")]
    delivered = spark.createDataFrame(now, "station_nk int, station_name string")
    args = ("station_nk", "station_id", ["station_name"])
    after = apply_delivery(spark.createDataFrame(past, ROW), delivered, *args, DAY)
    want = [
        (1, 7, "a", OLD, DAY), (2, 8, None, OLD, None), (3, 9, "c", OLD, DAY), (4, 10, "d", OLD, DAY),
        (5, 7, "a", DAY, None), (6, 9, None, DAY, None), (7, 11, "e", DAY, None),
    ]
    assert sorted(map(tuple, after.collect())) == want
    assert sorted(map(tuple, apply_delivery(after, delivered, *args, date(2020, 2, 1)).collect())) == want
    with pytest.raises(KeyViolation):
        apply_delivery(after, delivered.union(delivered), *args, DAY)


def test_overlapping_history_is_refused(spark):
    # Made up for the test: two rows of a station are valid in 2020; an empty period harms nothing.
    rows = [(1, OLD, None), (2, OLD, DAY), (2, DAY, DAY), (2, DAY, None)]
    history = spark.createDataFrame(rows, "nk int, valid_from date, valid_to date")
    check_history(history, "nk")
    with pytest.raises(KeyViolation, match="same time"):
        check_history(history.union(spark.createDataFrame([(1, DAY, None)], history.schema)), "nk")
