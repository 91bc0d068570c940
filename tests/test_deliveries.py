"""Profiles and loads of delivered trip files, in either layout, against plain-Python versions."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir, rows_of
from tripmart.operators.trips import FACT_COLUMNS, delivered_trip_facts
from tripmart.plans import deliveries, star
from tripmart.sources.snapshots import Tables
from tripmart.sources.tables import read_trip_files

RIDES = "ride_id string, started_at string, ended_at string, start_station_id string, end_station_id string, member_casual string"


@pytest.mark.parametrize("source", ["sf0.001", "odd"])
def test_profiles_of_deliveries(spark, tmp_path, source):
    files = read_trip_files(spark, data_dir(source))
    root = str(tmp_path / "profiles")
    deliveries.profile_deliveries(Tables(spark, root), {"trips_2019": files["trips_2019"].limit(3)})
    deliveries.profile_deliveries(Tables(spark, root), {"trips_2020": files["trips_2020"]})
    # The first file is delivered again, after the second.
    got = {(r.scope, r.column_name): r for r in deliveries.profile_deliveries(Tables(spark, root), {"trips_2019": files["trips_2019"]}).collect()}
    rows = {name: df.collect() for name, df in files.items()}
    scopes = {**{name: [name] for name in files}, "all": list(files)}
    want = {(s, c) for s, names in scopes.items() for n in names for c in files[n].columns}
    assert set(got) == want
    for (scope, column), r in got.items():
        values = [row[column] for n in scopes[scope] if column in files[n].columns for row in rows[n]]
        distinct = len({v for v in values if v is not None})
        assert r.row_count == len(values)
        assert r.null_pct == pytest.approx(100 * values.count(None) / len(values))
        assert abs(r.distinct_values - distinct) <= max(1, 0.05 * distinct)
        assert (r.valid_pct is not None) == (column in ("starttime", "stoptime"))


def test_rides_become_trips(spark):
    dims = star.star_dimensions(spark, data_dir("sf0.001"))
    station = dims.station.frame.orderBy("station_id").first()
    nk = str(station.station_nk)
    # Made up for the test.
    rides = [
        ("a", "2020-07-01 10:00:00.9", "2020-07-01 10:08:21.8", nk, "-5", "member"),  # 500 whole seconds: too short
        ("b", "2020-07-01 10:00:00.5", "2020-07-01 10:08:21.5", nk, "-5", "member"),
        ("b", "2020-07-01 10:00:00.5", "2020-07-01 10:08:21.5", nk, "-5", "member"),
        ("c", "2020-07-01 10:00:00.5", "2020-07-01 10:08:21.5", nk, "-5", "member"),
        ("d", "2020-07-01 10:00:00", "2020-07-01 11:00:00", nk, nk, "casual"),
        ("e", "2020-07-01 10:00:00", "2020-07-01 11:00:00", nk, nk, None),
        ("f", "soon", "2020-07-01 11:00:00", nk, nk, "member"),
        ("g", "1900-07-01 10:00:00", "2020-07-01 11:00:00", nk, nk, "member"),  # over 32 bits of seconds
        (None, "2020-03-08 01:30:00", "2020-03-08 03:30:00", None, nk, "member"),  # over a change of clocks
        (None, "2020-03-08 01:30:00", "2020-03-08 03:30:00", None, nk, "member"),
        (None, "2020-03-08 01:30:00", "2020-03-08 03:30:00", "", nk, "member"),
    ]
    older = read_trip_files(spark, data_dir("sf0.001"))["trips_2019"]
    got = delivered_trip_facts({"new": spark.createDataFrame(rides, RIDES), "old": older}, dims)
    new = sorted(tuple(r)[1:9] for r in got.where("source_file = 'new'").collect())
    july = (501, 20200701, 1000, 20200701, 1008, station.station_id, None, None)
    march = (7200, 20200308, 130, 20200308, 330, None, station.station_id, None)
    assert new == [july, july, march, march]
    assert {(r.year, r.month) for r in got.where("source_file = 'new'").collect()} == {("2020", "7"), ("2020", "3")}
    whole = star.trip_fact_rows(star.combine_trips([older]), dims)
    assert rows_of(got.where("source_file = 'old'"), FACT_COLUMNS) == rows_of(whole, FACT_COLUMNS)
