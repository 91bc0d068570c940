"""The star-schema jobs against their DuckDB reference SQL, on two table sets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir, duck
from tripmart.plans import star
from tripmart.plans import star_sql as S

CASES = [
    ("trips_by_weekday", S.TRIPS_BY_WEEKDAY),
    ("trips_by_hour", S.TRIPS_BY_HOUR),
    ("weekend_weekday_usage", S.WEEKEND_WEEKDAY_USAGE),
    ("monthly_trip_summary", S.MONTHLY_TRIP_SUMMARY),
    ("quarterly_duration_stats", S.QUARTERLY_DURATION_STATS),
    ("day_night_usage", S.DAY_NIGHT_USAGE),
    ("station_flows", S.STATION_FLOWS),
    ("station_hourly_net_flow", S.STATION_HOURLY_NET_FLOW),
    ("top_routes", S.TOP_ROUTES),
    ("top_bikes", S.TOP_BIKES),
    ("overnight_trips", S.OVERNIGHT_TRIPS),
    ("daily_active_bikes", S.DAILY_ACTIVE_BIKES),
    ("idle_bikes", S.IDLE_BIKES),
    ("station_rolling_7d", S.STATION_ROLLING_7D),
    ("dim_user_type", S.DIM_USER_TYPE),
    ("dim_station", S.DIM_STATION),
    ("dim_bike", S.DIM_BIKE),
    ("bike_monthly_usage", S.BIKE_MONTHLY_USAGE),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, folder, name, sql):
    src = data_dir(folder)
    df = getattr(star, name)(spark, src)
    cols = [c for c in df.columns if c != "created_at"]
    assert_same_rows(df, duck(src), sql, cols)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_trip_fact_rows_and_ids(spark, folder):
    src = data_dir(folder)
    fact = star.trip_fact(spark, src)
    cols = [c for c in fact.columns if c not in ("trip_id", "created_at")]
    assert_same_rows(fact, duck(src), S.TRIP_FACT, cols)
    ids = fact.agg(F.count("*"), F.countDistinct("trip_id"), F.min("trip_id"), F.max("trip_id"),
                   F.countDistinct("created_at")).first()
    assert ids[0] == ids[1] == ids[3] and ids[2] == 1 and ids[4] == 1


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_bike_usage_laws(spark, folder):
    src = data_dir(folder)
    usage = star.bike_usage(spark, src)
    assert_same_rows(usage, duck(src), S.BIKE_USAGE, ["bike_id", "trip_count", "total_duration"])
    n = usage.count()
    ids = usage.agg(F.min("usage_id"), F.max("usage_id"), F.countDistinct("usage_id")).first()
    assert (ids[0], ids[1], ids[2]) == (1, n, n)


def test_route_quantiles_within_bounds(spark):
    src = data_dir("sf0.01")
    fact, _ = star.fact_and_dimensions(spark, src)
    durations = {}
    for r in fact.where("start_station_id IS NOT NULL AND end_station_id IS NOT NULL").select(
            "start_station_id", "end_station_id", "trip_duration").collect():
        durations.setdefault((r[0], r[1]), []).append(r[2])
    got = star.route_duration_quantiles(spark, src).collect()
    assert len(got) == len(durations)
    for r in got:
        ds = durations[(r["start_station_id"], r["end_station_id"])]
        n = len(ds)
        assert r["trip_count"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            at_most = sum(1 for d in ds if d <= v)
            below = sum(1 for d in ds if d < v)
            assert v in ds and at_most >= (q - 0.01) * n and below + 1 <= (q + 0.01) * n + 1


def test_approximate_reports_within_bounds(spark):
    src = data_dir("sf0.01")
    fact, _ = star.fact_and_dimensions(spark, src)
    exact = {
        r["start_station_id"]: r
        for r in fact.where("start_station_id IS NOT NULL AND bike_id IS NOT NULL")
        .groupBy("start_station_id")
        .agg(F.count("*").alias("n"), F.countDistinct("bike_id").alias("d"))
        .collect()
    }
    for r in star.distinct_bikes_approx(spark, src).collect():
        e = exact[r["start_station_id"]]
        assert r["trip_count"] == e["n"]
        if e["d"] < 100:
            assert abs(r["approx_bikes"] - e["d"]) <= 1
        else:
            assert abs(r["approx_bikes"] - e["d"]) <= 0.1 * e["d"]
    durations = {}
    for r in fact.where("start_station_id IS NOT NULL").select("start_station_id", "trip_duration").collect():
        durations.setdefault(r[0], []).append(r[1])
    for r in star.duration_quantiles_approx(spark, src).collect():
        ds = durations[r["start_station_id"]]
        n = len(ds)
        assert r["trip_count"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert v in ds
            # Equal durations share a rank interval; some rank of v must lie in the window.
            at_most = sum(1 for d in ds if d <= v)
            below = sum(1 for d in ds if d < v)
            assert at_most >= (q - 0.01) * n and below + 1 <= (q + 0.01) * n + 1
