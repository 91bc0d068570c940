"""The vans' moves of a day: which stations give bikes to which, over the least distance."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.dimensions import Dimension, fits_broadcast

EARTH_RADIUS_MM = 6_371_008_800
FAR = np.int64(1) << 60


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Great-circle distances in millimetres between (latitude, longitude) rows in degrees."""
    (lat_a, lon_a), (lat_b, lon_b) = np.radians(a).T[..., None], np.radians(b).T[:, None]
    h = np.sin((lat_b - lat_a) / 2) ** 2 + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    return np.rint(2 * EARTH_RADIUS_MM * np.arcsin(np.sqrt(np.minimum(h, 1)))).astype(np.int64)


def cheapest_moves(spare: np.ndarray, lacking: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Bikes to move from each giver to each taker: as many as possible, at the least total cost.

    Each step sends bikes along the cheapest way from a giver with bikes left to a taker that
    still lacks some. The way may take back earlier moves, so the total stays the least possible.
    """
    spare, lacking, moved = spare.copy(), lacking.copy(), np.zeros(cost.shape, np.int64)
    givers, takers = np.arange(len(spare)), np.arange(len(lacking))
    while spare.any() and lacking.any():
        to_giver, to_taker = np.where(spare > 0, 0, FAR), np.full(len(lacking), FAR)
        via_taker, via_giver = np.full(len(spare), -1), np.full(len(lacking), -1)
        while True:
            ways = to_giver[:, None] + cost
            best = ways.argmin(0)
            nearer = ways[best, takers] < to_taker
            if not nearer.any():
                break
            to_taker[nearer], via_giver[nearer] = ways[best, takers][nearer], best[nearer]
            back = np.where(moved > 0, to_taker - cost, FAR)
            best = back.argmin(1)
            nearer = back[givers, best] < to_giver
            to_giver[nearer], via_taker[nearer] = back[givers, best][nearer], best[nearer]
        last = taker = int(np.where(lacking > 0, to_taker, FAR).argmin())
        forward, backward = [], []
        while True:
            giver = int(via_giver[taker])
            forward.append((giver, taker))
            taker = int(via_taker[giver])
            if taker < 0:
                break
            backward.append((giver, taker))
        bikes = min([spare[giver], lacking[last], *(moved[move] for move in backward)])
        for move in forward:
            moved[move] += bikes
        for move in backward:
            moved[move] -= bikes
        spare[giver] -= bikes
        lacking[last] -= bikes
    return moved


def _plan_day(day: pd.DataFrame) -> pd.DataFrame:
    day = day.sort_values("station_nk")
    give, take = day[day.balance < 0], day[day.balance > 0]
    place = ["latitude", "longitude"]
    moved = cheapest_moves(
        -give.balance.to_numpy(np.int64), take.balance.to_numpy(np.int64), distances(give[place].to_numpy(), take[place].to_numpy())
    )
    i, j = np.nonzero(moved)
    return pd.DataFrame({
        "date_id": day.date_id.iloc[0], "from_station_nk": give.station_nk.to_numpy()[i],
        "to_station_nk": take.station_nk.to_numpy()[j], "bikes": moved[i, j],
    })


def rebalancing_plan(balances: DataFrame, stations: Dimension) -> DataFrame:
    """Per date, the bikes to move between stations so that as many as possible return, over the least total distance.

    ``balances`` has ``station_id``, ``station_nk``, ``date_id`` and ``balance``, the bikes that a station
    lost that day (negative: gained). Stations without a usable position take no part. Each
    date is planned by itself, in one task, from at most one row per station.
    """
    usable = stations.frame.select("station_id", F.col("latitude").cast("double"), F.col("longitude").cast("double")).where(
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)"
    )
    usable = F.broadcast(usable) if fits_broadcast(balances.sparkSession, stations.rows) else usable
    placed = balances.where("balance <> 0").join(usable, "station_id")
    # The rows are few but take long: a given number of partitions is not coalesced.
    tasks = int(balances.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    days = placed.select("date_id", "station_nk", "balance", "latitude", "longitude").repartition(tasks, "date_id")
    return days.groupBy("date_id").applyInPandas(
        _plan_day, "date_id int, from_station_nk int, to_station_nk int, bikes bigint"
    )
