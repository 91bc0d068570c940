"""Overlapping trips of a bike, and the daily plan of moves, against brute force."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import permutations

import numpy as np

from tests.conftest import data_dir
from tripmart.functions.parsing import int32_from_text, local_timestamp_from_text
from tripmart.operators import fleet as ops
from tripmart.operators.dimensions import Dimension
from tripmart.operators.rebalancing import cheapest_moves, rebalancing_plan
from tripmart.plans import fleet
from tripmart.sources.tables import SHARED_TRIP_COLUMNS, read_trip_files, tagged_trips


def conflicts(rows):
    """Bike, start and stop of each trip with the number of others it overlaps."""
    bikes = {}
    for r in rows:
        if None not in r[:3] and r[2] > r[1]:
            bikes.setdefault(r[0], []).append(r)
    out = Counter()
    for trips in bikes.values():
        for i, a in enumerate(trips):
            n = sum(i != j and a[1] < b[2] and b[1] < a[2] for j, b in enumerate(trips))
            out[(*a, n)] += n > 0
    return +out


def parsed(trips):
    """Bike, times and stations of each distinct row."""
    times = [local_timestamp_from_text(c) for c in ("starttime", "stoptime")]
    return [tuple(r) for r in trips.distinct().select(int32_from_text("bikeid"), *times, "start_station_id", "end_station_id").collect()]


def test_conflicts_of_made_trips(spark):
    rng = random.Random(3)
    time = lambda minute: f"2020-01-0{1 + minute // 1440} {minute // 60 % 24:02}:{minute % 60:02}:00"
    rows = []
    for i in range(400):
        start = rng.randint(0, 2800)
        rows.append((str(rng.randint(1, 6)), time(start), time(min(start + rng.choice([0, 1, 30, 60, 300]), 2879)), str(i % 3), None))
    names = "bikeid string, starttime string, stoptime string, start_station_id string, end_station_id string"
    trips = spark.createDataFrame([*rows, *rows[:9]], names)
    got = Counter(tuple(r) for r in ops.bike_trip_conflicts(trips).collect())
    assert got == conflicts(parsed(trips)) and sum(r[-1] * n for r, n in got.items()) % 2 == 0
    assert ops.bike_trip_conflicts(trips.limit(0)).count() == 0


def test_conflicts_in_whole_files(spark):
    trips = tagged_trips(read_trip_files(spark, data_dir("odd"))).select(*SHARED_TRIP_COLUMNS)
    got = Counter(tuple(r) for r in fleet.bike_trip_conflicts(spark, data_dir("odd")).collect())
    assert got == conflicts(parsed(trips))


def test_cheapest_moves():
    rng = np.random.default_rng(5)
    for _ in range(60):
        spare, lacking = rng.integers(1, 3, rng.integers(1, 4)), rng.integers(1, 3, rng.integers(1, 4))
        cost = rng.integers(0, 50, (len(spare), len(lacking)))
        moved = cheapest_moves(spare, lacking, cost)
        givers, takers = np.repeat(np.arange(len(spare)), spare), np.repeat(np.arange(len(lacking)), lacking)
        few, many = sorted((givers, takers), key=len)
        price = cost if few is givers else cost.T
        least = min(sum(price[a, b] for a, b in zip(few, order)) for order in permutations(many, len(few)))
        assert moved.min() >= 0 and (moved.sum(1) <= spare).all() and (moved.sum(0) <= lacking).all()
        assert moved.sum() == len(few) and (moved * cost).sum() == least


def test_plan_skips_stations_without_a_position(spark):
    places = [(1, 10.0, 10.0), (2, 10.0, 11.0), (3, 10.0, 12.0), (4, 0.0, 0.0), (5, None, 1.0), (6, math.nan, 1.0), (7, 91.0, 1.0)]
    stations = Dimension(spark.createDataFrame(places, "station_id long, latitude double, longitude double"), 7, "station_id", "station_nk")
    day = [(1, 2), (2, -1), (3, -3), (4, -9), (5, -9), (6, -9), (7, -9)]
    rows = [(s, s * 10, d, b) for d in (20200101, 20200102) for s, b in day] + [(1, 10, 20200103, 5)]
    balances = spark.createDataFrame(rows, "station_id long, station_nk int, date_id int, balance long")
    got = sorted(map(tuple, rebalancing_plan(balances, stations).collect()))
    assert got == [(d, s, 10, 1) for d in (20200101, 20200102) for s in (20, 30)]


def test_plan_undoes_the_balance(spark):
    src = data_dir("sf0.001")
    left = Counter({(r.date_id, r.station_nk): r.balance for r in fleet.station_daily_balance(spark, src).collect()})
    plan = fleet.station_rebalancing_plan(spark, src).collect()
    assert plan and len(plan) == len({tuple(r)[:3] for r in plan})
    for r in plan:
        assert 0 < r.bikes <= min(-left[r.date_id, r.from_station_nk], left[r.date_id, r.to_station_nk])
        left[r.date_id, r.from_station_nk] += r.bikes
        left[r.date_id, r.to_station_nk] -= r.bikes
