"""Fleet reports against brute-force counts over the small tables."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta

from tests.conftest import data_dir
from tripmart.operators import fleet as ops
from tripmart.plans import fleet, star

SRC = "sf0.001"
FIRST, LAST = date(2020, 1, 1), date(2020, 1, 4)

# Made up for the test: bike, start, stop, end station.
TRIPS = [
    ("1", "2019-12-30 10:00:00", "2019-12-30 11:00:00", "7"),
    ("1", "2020-01-01 23:00:00", "2020-01-03 00:00:00", "8"),
    ("1", "2020-01-01 23:00:00", "2020-01-03 00:00:00", "8"),
    ("2", "2020-01-02 09:00:00", "2020-01-02 10:00:00.5", "7"),
    ("2", "2020-01-02 09:30:00", "2020-01-02 10:00:00.5", None),
    ("3", "2020-01-02 10:00:00", "2020-01-02 10:00:00", "9"),
    ("4", "2020-01-04 12:00:00", "2020-01-04 11:00:00", "9"),
    ("x", "2020-01-04 12:00:00", "2020-01-04 13:00:00", "9"),
    (None, None, "soon", "9"),
]


def made_trips(spark):
    return spark.createDataFrame(TRIPS, "bikeid string, starttime string, stoptime string, end_station_id string")


def test_station_daily_balance(spark):
    fact, dims = star.fact_and_dimensions(spark, data_dir(SRC))
    left, came = Counter(), Counter()
    for r in fact.collect():
        left[r.start_station_id, r.start_date] += 1
        came[r.end_station_id, r.stop_date] += 1
    keys = {k for k in left | came if None not in k}
    names = {r.station_id: r.station_nk for r in dims.station.frame.collect()}
    want = {(s, names[s], d, left[s, d], came[s, d], left[s, d] - came[s, d]) for s, d in keys}
    rows = fleet.station_daily_balance(spark, data_dir(SRC)).collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want


def test_subscriber_demographics(spark):
    want = Counter()
    for r in star.combined_trips(spark, data_dir(SRC)).collect():
        year = (r.birth_year or "").strip(" ")
        want[int(year) // 10 * 10 if len(year) == 4 and year.isdecimal() else None, r.gender] += 1
    got = {(r.birth_decade, r.gender): r.trip_count for r in fleet.subscriber_demographics(spark, data_dir(SRC)).collect()}
    assert got == dict(want)


def test_fleet_peak_use(spark):
    got = {tuple(r) for r in ops.fleet_peak_use(made_trips(spark), FIRST, LAST).collect()}
    assert got == {
        (date(2020, 1, 1), 1, datetime(2020, 1, 1, 23)),
        (date(2020, 1, 2), 3, datetime(2020, 1, 2, 9, 30)),
        (date(2020, 1, 4), 1, datetime(2020, 1, 4, 12)),
    }


def test_station_overnight_stock(spark):
    got = {tuple(r) for r in ops.station_overnight_stock(made_trips(spark), FIRST, LAST).collect()}
    # Bike 1 rides over the first two midnights; bike 2's later start of two equal stops has no station.
    want = {(date(2020, 1, 2) + timedelta(i), s, 1) for i in range(3) for s in (None, 9)}
    assert got == want | {(date(2020, 1, 3), 8, 1), (date(2020, 1, 4), 8, 1)}


def test_reports_over_whole_files(spark):
    assert fleet.fleet_peak_use(spark, data_dir(SRC)).count() > 300
    assert fleet.station_overnight_stock(spark, data_dir(SRC)).count() > 300


def test_station_demand_forecast(spark):
    """Closer than each station's mean, and blind to the trips of the forecast quarter."""
    src = data_dir("sf0.01")
    fact, dims = star.fact_and_dimensions(spark, src)
    daily = ops.daily_departures(fact).cache()
    first, day, last = date(2019, 1, 1), date(2020, 10, 1), date(2020, 12, 31)
    rows = ops.demand_forecast(daily, dims.station, first, day, last).collect()
    trips, before = Counter(), Counter()
    names = {r.station_id: r.station_nk for r in dims.station.frame.collect()}
    for r in daily.collect():
        trips[names[r.start_station_id], r.start_date] = r.departures
        before[names[r.start_station_id]] += r.departures if r.start_date < 20201001 else 0
    assert len(rows) == len({(r.station_nk, r.start_date) for r in rows}) == 92 * len(names)
    assert all(r.actual_departures == trips[r.station_nk, r.start_date] for r in rows)
    error = sum((r.predicted_departures - r.actual_departures) ** 2 for r in rows)
    plain = sum((before[r.station_nk] / (day - first).days - r.actual_departures) ** 2 for r in rows)
    assert error < 0.97 * plain
    blind = ops.demand_forecast(daily.where("start_date < 20201001"), dims.station, first, day, last).collect()
    key = lambda r: (r.station_nk, r.start_date, r.predicted_departures)
    assert sorted(map(key, blind)) == sorted(map(key, rows))
    nothing = ops.demand_forecast(daily.where("false"), dims.station, first, day, day).collect()
    assert {r.predicted_departures for r in nothing} == {0.0}
