"""Reports over the trip fact and its dimensions.

Calendar and clock joins are broadcast (both tables are bounded by
construction), and every aggregate is computed partially before the
shuffle, so hot stations or bikes only add map-side work. Top-k reports end
in ``orderBy().limit()``, which Spark plans as a per-partition top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.dimensions import Dimension, fits_broadcast, lookup


def _duration_measures(total: bool = True, mean: bool = True) -> list:
    out = [F.count(F.lit(1)).alias("trip_count")]
    if total:
        out.append(F.sum(F.col("trip_duration").cast("bigint")).cast("bigint").alias("total_duration"))
    if mean:
        out.append(F.avg("trip_duration").cast("double").alias("avg_duration"))
    return out


def _with_calendar(fact: DataFrame, dates: DataFrame, *attrs: str) -> DataFrame:
    side = dates.select(F.col("date_id").alias("__tm_date"), *attrs)
    return fact.where(F.col("start_date").isNotNull()).join(
        F.broadcast(side), F.col("start_date") == F.col("__tm_date")
    )


def _with_clock(fact: DataFrame, times: DataFrame, *attrs: str) -> DataFrame:
    side = times.select(F.col("time_id").alias("__tm_time"), *attrs)
    return fact.where(F.col("start_time").isNotNull()).join(
        F.broadcast(side), F.col("start_time") == F.col("__tm_time")
    )


def _dim_side(dim: Dimension, *cols: str) -> DataFrame:
    side = dim.frame.select(*cols)
    return F.broadcast(side) if fits_broadcast(side.sparkSession, dim.rows) else side


def trips_by_weekday(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Trips, total and mean duration per weekday name of the start date."""
    return _with_calendar(fact, dates, "day_name").groupBy("day_name").agg(*_duration_measures())


def trips_by_hour(fact: DataFrame, times: DataFrame) -> DataFrame:
    """Trips and mean duration per hour (00-23) of the start time."""
    return _with_clock(fact, times, "hours_24").groupBy("hours_24").agg(*_duration_measures(total=False))


def weekend_weekday_usage(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Trips, total and mean duration per start year and weekend indicator."""
    return (
        _with_calendar(fact, dates, "year_actual", "weekend_indr")
        .groupBy("year_actual", "weekend_indr")
        .agg(*_duration_measures())
    )


def monthly_trip_summary(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Trips, distinct bikes, total and mean duration per start year and month."""
    return (
        _with_calendar(fact, dates, "year_actual", "month_actual")
        .groupBy("year_actual", "month_actual")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.count_distinct("bike_id").alias("distinct_bikes"),
            F.sum(F.col("trip_duration").cast("bigint")).cast("bigint").alias("total_duration"),
            F.avg("trip_duration").cast("double").alias("avg_duration"),
        )
    )


def quarterly_duration_stats(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Trips and duration statistics per start year and quarter name."""
    return (
        _with_calendar(fact, dates, "year_actual", "quarter_name")
        .groupBy("year_actual", "quarter_name")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.min("trip_duration").alias("min_duration"),
            F.max("trip_duration").alias("max_duration"),
            F.sum(F.col("trip_duration").cast("bigint")).cast("bigint").alias("total_duration"),
            F.avg("trip_duration").cast("double").alias("avg_duration"),
        )
    )


def day_night_usage(fact: DataFrame, times: DataFrame) -> DataFrame:
    """Trips and mean duration per day/night and AM/PM of the start time."""
    return (
        _with_clock(fact, times, "day_night", "day_time_name")
        .groupBy("day_night", "day_time_name")
        .agg(*_duration_measures(total=False))
    )


def station_flows(fact: DataFrame, stations: Dimension) -> DataFrame:
    """Departures and arrivals per station of the dimension, zeros included."""
    moves = fact.select(
        F.explode(
            F.array(
                F.struct(F.col("start_station_id").alias("sid"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                F.struct(F.col("end_station_id").alias("sid"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
            )
        ).alias("m")
    ).select("m.*")
    counts = (
        moves.where(F.col("sid").isNotNull())
        .groupBy("sid")
        .agg(F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"))
    )
    side = F.broadcast(counts) if fits_broadcast(counts.sparkSession, stations.rows) else counts
    joined = stations.frame.select("station_id", "station_nk", "station_name").join(
        side, F.col("station_id") == F.col("sid"), "left"
    )
    dep = F.coalesce(F.col("departures"), F.lit(0)).cast("bigint")
    arr = F.coalesce(F.col("arrivals"), F.lit(0)).cast("bigint")
    return joined.select(
        "station_id", "station_nk", "station_name", dep.alias("departures"), arr.alias("arrivals"),
        (arr - dep).alias("net_inflow"),
    )


def station_hourly_net_flow(fact: DataFrame) -> DataFrame:
    """Departures (by start) and arrivals (by stop) per station and hour."""
    moves = fact.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("start_station_id").alias("station_id"),
                    F.floor(F.col("start_time") / 100).cast("int").alias("hour"),
                    F.lit(1).alias("dep"),
                    F.lit(0).alias("arr"),
                ),
                F.struct(
                    F.col("end_station_id").alias("station_id"),
                    F.floor(F.col("stop_time") / 100).cast("int").alias("hour"),
                    F.lit(0).alias("dep"),
                    F.lit(1).alias("arr"),
                ),
            )
        ).alias("m")
    ).select("m.*")
    agg = (
        moves.where(F.col("station_id").isNotNull() & F.col("hour").isNotNull())
        .groupBy("station_id", "hour")
        .agg(F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"))
    )
    return agg.withColumn("net_inflow", F.col("arrivals") - F.col("departures"))


def top_routes(fact: DataFrame, stations: Dimension, k: int = 10) -> DataFrame:
    """The ``k`` most frequent directed station pairs, ties by smaller ids."""
    pairs = (
        fact.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
        .groupBy("start_station_id", "end_station_id")
        .agg(F.count(F.lit(1)).alias("trip_count"), F.avg("trip_duration").cast("double").alias("avg_duration"))
    )
    top = pairs.orderBy(F.desc("trip_count"), "start_station_id", "end_station_id").limit(k)
    ranked = top.withColumn(
        "route_rank",
        F.row_number().over(Window.orderBy(F.desc("trip_count"), "start_station_id", "end_station_id")).cast("int"),
    )
    s = _dim_side(stations, F.col("station_id").alias("sid_s"), F.col("station_nk").alias("start_station_nk"))
    e = _dim_side(stations, F.col("station_id").alias("sid_e"), F.col("station_nk").alias("end_station_nk"))
    return (
        ranked.join(s, F.col("start_station_id") == F.col("sid_s"), "left")
        .join(e, F.col("end_station_id") == F.col("sid_e"), "left")
        .select(
            "route_rank", "start_station_id", "end_station_id", "start_station_nk", "end_station_nk",
            "trip_count", "avg_duration",
        )
    )


def top_bikes(fact: DataFrame, bikes: Dimension, k: int = 10) -> DataFrame:
    """The ``k`` bikes with the largest total duration, ties by smaller id."""
    per_bike = (
        fact.where(F.col("bike_id").isNotNull())
        .groupBy("bike_id")
        .agg(*_duration_measures(mean=False))
    )
    order = [F.desc("total_duration"), F.asc("bike_id")]
    top = per_bike.orderBy(*order).limit(k)
    ranked = top.withColumn("bike_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    side = _dim_side(bikes, F.col("bike_id").alias("bid"), "bike_nk", "model")
    return ranked.join(side, F.col("bike_id") == F.col("bid"), "left").select(
        "bike_rank", "bike_id", "bike_nk", "model", "trip_count", "total_duration"
    )


def _as_date(date_id_col):
    return F.make_date(
        F.floor(date_id_col / 10000).cast("int"),
        F.floor((date_id_col % 10000) / 100).cast("int"),
        (date_id_col % 100).cast("int"),
    )


def overnight_trips(fact: DataFrame) -> DataFrame:
    """Per start date, trips whose stop date is later, and the largest gap in days."""
    days = F.datediff(_as_date(F.col("stop_date")), _as_date(F.col("start_date")))
    return (
        fact.where(F.col("start_date").isNotNull() & F.col("stop_date").isNotNull())
        .select("start_date", days.alias("days"))
        .where(F.col("days") > 0)
        .groupBy("start_date")
        .agg(F.count(F.lit(1)).alias("overnight_count"), F.max("days").cast("int").alias("max_days"))
    )


def daily_active_bikes(fact: DataFrame) -> DataFrame:
    """Per start date, trips and exact distinct non-NULL bikes."""
    return (
        fact.where(F.col("start_date").isNotNull())
        .groupBy("start_date")
        .agg(F.count(F.lit(1)).alias("trip_count"), F.count_distinct("bike_id").alias("active_bikes"))
    )


def idle_bikes(fact: DataFrame, bikes: Dimension) -> DataFrame:
    """Bikes of the dimension that no fact row names."""
    busy = fact.where(F.col("bike_id").isNotNull()).select(F.col("bike_id").alias("busy_id")).distinct()
    return bikes.frame.join(busy, F.col("bike_id") == F.col("busy_id"), "left_anti").select(
        "bike_id", "bike_nk", "type", "model", "purchase_date"
    )


def station_rolling_7d(fact: DataFrame) -> DataFrame:
    """Per station and start day: that day's trips and those of the 7 days ending on it.

    The window runs over the per-day counts, at most one row per station
    and calendar day, so a busy station adds days, not trips, to its task.
    """
    daily = (
        fact.where(F.col("start_station_id").isNotNull() & F.col("start_date").isNotNull())
        .groupBy("start_station_id", "start_date")
        .agg(F.count(F.lit(1)).alias("day_count"))
        .withColumn("__tm_day", F.unix_date(_as_date(F.col("start_date"))))
    )
    w = Window.partitionBy("start_station_id").orderBy("__tm_day").rangeBetween(-6, 0)
    return daily.select(
        "start_station_id", "start_date", "day_count", F.sum("day_count").over(w).cast("bigint").alias("rolling_7d_count")
    )


def duration_quantiles_approx(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile per start station from a mergeable sketch.

    ``accuracy`` bounds the rank error at 1/accuracy of the group size;
    sketches are built per partition and merged, never sorting all rows.
    """
    q = F.percentile_approx("trip_duration", [0.5, 0.9], accuracy)
    return (
        fact.where(F.col("start_station_id").isNotNull())
        .groupBy("start_station_id")
        .agg(F.count(F.lit(1)).alias("trip_count"), q.alias("q"))
        .select(
            "start_station_id", "trip_count", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")
        )
    )


def distinct_bikes_approx(fact: DataFrame, log_buckets: int = 12) -> DataFrame:
    """Distinct bikes per start station from a HyperLogLog sketch of 2^``log_buckets`` buckets; small counts are near exact."""
    return (
        fact.where(F.col("start_station_id").isNotNull() & F.col("bike_id").isNotNull())
        .groupBy("start_station_id")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg("bike_id", log_buckets)).cast("double").alias("approx_bikes"),
        )
    )


def bike_usage(fact: DataFrame) -> DataFrame:
    """Trips and seconds ridden per bike id, all NULL ids forming one group."""
    return fact.groupBy("bike_id").agg(*_duration_measures(mean=False))


def bike_monthly_usage(fact: DataFrame) -> DataFrame:
    """Trips and seconds ridden per bike and start month (yyyymm), to follow wear over time.

    Trips with a NULL bike id or start date are left out."""
    return (
        fact.where(F.col("bike_id").isNotNull() & F.col("start_date").isNotNull())
        .groupBy("bike_id", F.floor(F.col("start_date") / 100).cast("int").alias("start_month"))
        .agg(*_duration_measures(mean=False))
    )


def route_duration_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per directed station pair: trips, and median and 90th percentile duration from a mergeable sketch.

    Slow routes show up as pairs whose median is high for their distance.
    Trips with a NULL station id on either end are left out."""
    q = F.percentile_approx("trip_duration", [0.5, 0.9], accuracy)
    return (
        fact.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
        .groupBy("start_station_id", "end_station_id")
        .agg(F.count(F.lit(1)).alias("trip_count"), q.alias("q"))
        .select(
            "start_station_id", "end_station_id", "trip_count",
            F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
        )
    )


def trip_summary(fact: DataFrame, stations: Dimension, bikes: Dimension) -> DataFrame:
    """Trips, riding time and distinct bikes by period, start station and bike type, with all subtotals.

    There is one set of groups for each period (all, year, month), with and without the
    station, and with and without the type. A missing month, station or type is a group of its own.
    Trips are first counted per month, station and bike, so the twelve sets are made from fewer rows.
    """
    counted = fact.groupBy(F.expr("start_date div 100").alias("month"), "start_station_id", "bike_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum(F.col("trip_duration").cast("bigint")).alias("seconds")
    )
    named = lookup(counted, F.col("start_station_id"), stations.frame, "station_id", "station_nk", "station_nk", stations.rows)
    named = lookup(named, F.col("bike_id"), bikes.frame.select(F.col("bike_id").alias("id"), "type"), "id", "type", "bike_type", bikes.rows)
    named = named.withColumns({
        "start_year": F.expr("int(month div 100)"), "start_month": F.expr("int(month % 100)"),
    })
    periods = ([], ["start_year"], ["start_year", "start_month"])
    sets = [p + s + t for p in periods for s in ([], ["station_nk"]) for t in ([], ["bike_type"])]
    without = lambda c: F.grouping(c) == 1
    period = F.when(without("start_year"), "all").when(without("start_month"), "year").otherwise("month")
    keys = ("start_year", "start_month", "station_nk", "bike_type")
    return named.groupingSets(sets, *keys).agg(
        period.alias("period"), (~without("station_nk")).alias("by_station"), (~without("bike_type")).alias("by_type"),
        F.sum("trips").alias("trip_count"), F.sum("seconds").alias("total_duration"), F.count_distinct("bike_id").alias("bikes"),
    ).select("period", "by_station", "by_type", *keys, "trip_count", "total_duration", "bikes")
