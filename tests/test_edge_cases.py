"""Hand-built trips and dimensions that exercise each rule of the trip fact."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tripmart.operators import reports
from tripmart.operators.dimensions import date_dimension, time_dimension
from tripmart.operators.schema import stamp_ingest_time
from tripmart.operators.trips import build_dimensions, combine_trips, trip_fact_rows
from tripmart.sources.tables import SHARED_TRIP_COLUMNS, TRIP_COLUMNS

BIKE = "bike_id bigint, type string, model string, purchase_date date"
STATION = "station_id bigint, station_name string, latitude double, longitude double"
USER_TYPE = "user_type_id bigint, user_type_name string"


def trip(duration, start, stop, frm, to, bike, usertype, gender="1"):
    row = dict.fromkeys(TRIP_COLUMNS)
    row.update(tripduration=duration, starttime=start, stoptime=stop, start_station_id=frm, end_station_id=to,
               bikeid=bike, usertype=usertype, gender=gender, year="2019", month="1")
    return row


# Made up for the test: ten trips, each aimed at one rule.
TRIPS_2019 = [
    trip("501", "2019-01-01 00:09:59.9990", "2019-01-01 00:18:20.9990", "10", "20", "100", "Subscriber"),
    trip("501", "2019-01-01 00:09:59.9990", "2019-01-01 00:18:20.9990", "10", "20", "100", "Subscriber"),
    trip("501", "2019-01-01 00:09:59.9990", "2019-01-01 00:18:20.9990", "10", "20", "100", "Subscriber", "2"),
    trip("500", "2019-06-01 12:00:00.0000", "2019-06-01 12:08:20.0000", "10", "20", "300", "Subscriber"),
    trip("900", "2019-06-01 12:00:00.0000", "2019-06-01 12:15:00.0000", "10", "20", "300", "Customer"),
    trip("1200", "2019-12-31 23:50:00.0000", "2020-01-01 00:10:00.0000", "20", "10", "200", "Subscriber"),
]
TRIPS_2020 = [
    trip("1200", "2019-12-31 23:50:00.0000", "2020-01-01 00:10:00.0000", "20", "10", "200", "Subscriber"),
    trip("600", "2020-02-29 07:00:00.0000", "2020-02-29 07:10:00.0000", "10", "99", "999", "Subscriber", None),
    trip("700", "2020-03-08 02:30:00", "2020-03-08 02:41:40", "10", "10", None, "Subscriber", None),
    trip(None, "2020-05-01 09:00:00.0000", "2020-05-01 09:30:00.0000", "10", "20", "100", "Subscriber"),
]


@pytest.fixture(scope="module")
def star(spark):
    bikes = spark.createDataFrame([(300, "cargo", "m3", None), (100, "classic", "m1", date(2015, 1, 1)),
                                   (200, "electric", "m2", None)], BIKE)
    stations = spark.createDataFrame([(20, "B", 1.0, 2.0), (10, "A", 3.0, 4.0)], STATION)
    users = spark.createDataFrame([(1, "Subscriber"), (2, "Customer")], USER_TYPE)
    dims = build_dimensions(spark, users, stations, bikes)
    older = spark.createDataFrame(TRIPS_2019, ", ".join(f"{c} string" for c in TRIP_COLUMNS)).select(*SHARED_TRIP_COLUMNS)
    newer = spark.createDataFrame(TRIPS_2020, ", ".join(f"{c} string" for c in TRIP_COLUMNS))
    from datetime import datetime
    combined = combine_trips([stamp_ingest_time(older, datetime(2024, 1, 1, 1)),
                              stamp_ingest_time(newer, datetime(2024, 1, 1, 2))])
    return dims, trip_fact_rows(combined, dims)


def test_fact_rows(star):
    _, fact = star
    got = sorted((tuple(r) for r in fact.select(
        "trip_duration", "start_date", "start_time", "stop_date", "stop_time",
        "start_station_id", "end_station_id", "bike_id", "user_type_id").collect()), key=str)
    assert got == sorted([
        (501, 20190101, 9, 20190101, 18, 1, 2, 1, 1),
        (501, 20190101, 9, 20190101, 18, 1, 2, 1, 1),
        (1200, 20191231, 2350, 20200101, 10, 2, 1, 2, 1),
        (1200, 20191231, 2350, 20200101, 10, 2, 1, 2, 1),
        (600, 20200229, 700, 20200229, 710, 1, None, None, 1),
        (700, 20200308, 230, 20200308, 241, 1, 1, None, 1),
    ], key=str)


def test_usage_groups_unmatched_bikes(star):
    _, fact = star
    got = {tuple(r) for r in reports.bike_usage(fact).collect()}
    assert got == {(1, 2, 1002), (2, 2, 2400), (None, 2, 1300)}


def test_overnight(star):
    _, fact = star
    assert [tuple(r) for r in reports.overnight_trips(fact).collect()] == [(20191231, 2, 1)]


def test_dimension_ids_follow_natural_key(star):
    dims, _ = star
    assert [tuple(r) for r in dims.bike.frame.select("bike_id", "bike_nk").orderBy("bike_id").collect()] == [
        (1, 100), (2, 200), (3, 300)]


CALENDAR_CASES = [
    (date(1998, 1, 1), "1st", 1, "1998-W01", date(1997, 12, 29), "weekday"),
    (date(2019, 12, 30), "30th", 5, "2020-W01", date(2019, 12, 30), "weekday"),
    (date(2020, 2, 29), "29th", 5, "2020-W09", date(2020, 2, 24), "weekend"),
    (date(2021, 1, 3), "3rd", 1, "2020-W53", date(2020, 12, 28), "weekend"),
    (date(2077, 12, 31), "31st", 5, "2077-W52", date(2077, 12, 27), "weekday"),
]


def test_calendar(spark):
    dates = date_dimension(spark)
    assert dates.count() == 29220
    assert dates.where(F.col("date_actual").isNull() | F.col("mmddyyyy").isNull()).count() == 0
    rows = {r["date_actual"]: r for r in dates.where(F.col("date_actual").isin([c[0] for c in CALENDAR_CASES])).collect()}
    for d, suffix, wom, iso, monday, indr in CALENDAR_CASES:
        r = rows[d]
        assert (r.day_suffix, r.week_of_month, r.week_of_year_iso, r.first_day_of_week, r.weekend_indr) == (
            suffix, wom, iso, monday, indr)
    leap = rows[date(2020, 2, 29)]
    assert (leap.date_id, leap.day_name, leap.month_name, leap.quarter_name, leap.mmyyyy, leap.last_day_of_quarter) == (
        20200229, "Saturday", "February", "First", "022020", date(2020, 3, 31))


def test_clock(spark):
    times = {r["day_minutes"]: r for r in time_dimension(spark).collect()}
    assert len(times) == 1440
    assert tuple(times[9])[:5] == (9, "00:09:00", "00", "12", "09")
    assert tuple(times[1439]) == (2359, "23:59:00", "23", "11", "59", 1439, "PM", "Night")
    assert (times[7 * 60].day_night, times[19 * 60 + 59].day_night, times[20 * 60].day_night) == ("Day", "Day", "Night")


def test_strict_filter_fails_on_unreadable_duration(spark):
    from tripmart.operators.trips import filter_trips

    rows = [("501", "Subscriber"), ("abc", "Subscriber"), (None, "Subscriber"), ("xyz", "Customer")]
    df = spark.createDataFrame(rows, "tripduration string, usertype string")
    assert [r[0] for r in filter_trips(df).collect()] == ["501"]
    with pytest.raises(Exception, match="unreadable trip duration: abc"):
        filter_trips(df, strict=True).collect()
    fine = spark.createDataFrame([("501", "Subscriber"), (None, "Subscriber"), ("abc", "Customer"), ("abc", None)],
                                 "tripduration string, usertype string")
    assert [r[0] for r in filter_trips(fine, strict=True).collect()] == ["501"]


def test_ordered_preview_repeats(spark):
    from tripmart.operators.profiling import preview

    df = spark.range(1000).selectExpr("id", "id % 7 AS k").repartition(5)
    first = [tuple(r) for r in preview(df, 5, ["k", "id"]).collect()]
    assert first == [(0, 0), (7, 0), (14, 0), (21, 0), (28, 0)]
    assert len(preview(df, 20).collect()) == 20
