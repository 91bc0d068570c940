"""Reports for running the fleet: station balances and stock, peak use, and who rides.

Trips are reduced to counts per station, bike or moment before any window, so
a busy station or bike adds map-side work and not rows to one task.
"""

from __future__ import annotations

from calendar import monthrange
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.parsing import epoch_micros, int32_from_text, local_timestamp_from_text
from tripmart.operators.dimensions import Dimension, lookup
from tripmart.operators.trips import row_digest


def station_daily_balance(fact: DataFrame, stations: Dimension) -> DataFrame:
    """Per station and date, departures, arrivals and their difference.

    A trip without a station or date at one end still counts at the other.
    """
    ends = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("start_date").alias("date_id"), F.lit(1).alias("left")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("stop_date").alias("date_id"), F.lit(0).alias("left")),
    )
    daily = (
        fact.select(F.inline(ends))
        .where("station_id IS NOT NULL AND date_id IS NOT NULL")
        .groupBy("station_id", "date_id")
        .agg(F.sum("left").alias("departures"), F.sum(1 - F.col("left")).alias("arrivals"))
    )
    named = lookup(daily, F.col("station_id"), stations.frame, "station_id", "station_nk", "station_nk", stations.rows)
    return named.select(
        "station_id", "station_nk", "date_id", "departures", "arrivals", (F.col("departures") - F.col("arrivals")).alias("balance")
    )


def subscriber_demographics(combined: DataFrame) -> DataFrame:
    """Trips and riding time per birth decade and gender; a birth year that is not four digits gives NULL."""
    year = F.trim("birth_year")
    decade = F.when(year.rlike(r"\A[0-9]{4}\z"), F.concat(F.substring(year, 1, 3), F.lit("0")).try_cast("int"))
    seconds = int32_from_text("tripduration").cast("bigint")
    return combined.groupBy(decade.alias("birth_decade"), "gender").agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum(seconds).alias("total_duration"), F.avg(seconds).alias("avg_duration")
    )


def _days(first: Column, last: Column) -> Column:
    """The dates from ``first`` to ``last``, none if they are the wrong way round."""
    return F.when(first <= last, F.sequence(first, last))


def fleet_peak_use(trips: DataFrame, first: date, last: date) -> DataFrame:
    """Per date, the largest number of trips under way at one moment, and the first such moment.

    Equal rows count once. A trip is under way from its start until just
    before its stop. Each start adds one and each stop takes one away; days
    are summed on their own and begin with what earlier days left over.
    """
    rides = trips.distinct().select(
        local_timestamp_from_text("starttime").alias("start"), local_timestamp_from_text("stoptime").alias("stop")
    ).where("stop > start")
    changes = rides.selectExpr("inline(array(struct(start AS moment, 1 AS change), struct(stop AS moment, -1 AS change)))")
    midnights = trips.sparkSession.range(1).select(
        F.explode(_days(F.lit(first), F.lit(last))).alias("day")
    ).select(F.col("day").cast("timestamp_ntz").alias("moment"), F.lit(0).alias("change"))
    moments = (
        changes.unionByName(midnights).groupBy("moment").agg(F.sum("change").alias("change"))
        .withColumn("ride_date", F.col("moment").cast("date"))
    )
    earlier = Window.orderBy("ride_date").rowsBetween(Window.unboundedPreceding, -1)
    left_over = moments.groupBy("ride_date").agg(F.sum("change").alias("net")).select(
        "ride_date", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("left_over")
    )
    so_far = F.sum("change").over(Window.partitionBy("ride_date").orderBy("moment"))
    under_way = moments.withColumn("so_far", so_far).join(left_over, "ride_date").select(
        "ride_date", "moment", (F.col("so_far") + F.col("left_over")).alias("n")
    )
    return (
        under_way.where(F.col("ride_date").between(F.lit(first), F.lit(last)))
        .groupBy("ride_date")
        .agg(F.max("n").alias("peak_trips"), F.min_by("moment", F.struct(-F.col("n"), F.col("moment"))).alias("peak_at"))
        .where("peak_trips > 0")
    )


def station_overnight_stock(trips: DataFrame, first: date, last: date) -> DataFrame:
    """Per date and station, the bikes standing there at the midnight that ends the date.

    A bike stands where its latest trip before that midnight ended (ties: the
    later start, then the larger station), unless a trip of it is under way.
    """
    rides = trips.select(
        int32_from_text("bikeid").alias("bike"), local_timestamp_from_text("starttime").alias("start"),
        local_timestamp_from_text("stoptime").alias("stop"), int32_from_text("end_station_id").alias("station_nk"),
    ).where("bike IS NOT NULL AND stop >= start")
    rides = rides.withColumns({"start_day": F.col("start").cast("date"), "stop_day": F.col("stop").cast("date")})

    parked = rides.groupBy("bike", "stop_day").agg(F.max(F.struct("stop", "start", "station_nk")).alias("final"))
    next_stop = F.lead("stop_day").over(Window.partitionBy("bike").orderBy("stop_day"))
    nights = _days(F.greatest("stop_day", F.lit(first)), F.least(F.date_sub("next_stop", 1), F.lit(last)))
    standing = parked.withColumn("next_stop", next_stop).select(
        "bike", F.col("final.station_nk").alias("station_nk"), F.explode(nights).alias("stock_date")
    )
    away = _days(F.greatest("start_day", F.lit(first)), F.least(F.date_sub("stop_day", 1), F.lit(last)))
    riding = rides.where("stop_day > start_day").select("bike", F.explode(away).alias("stock_date"))
    return (
        standing.join(riding, ["bike", "stock_date"], "left_anti")
        .groupBy("stock_date", "station_nk")
        .agg(F.count(F.lit(1)).alias("bikes"))
    )


def bike_trip_conflicts(trips: DataFrame) -> DataFrame:
    """Trips during which the same bike was on another trip, with the number of those trips: a record must be wrong.

    Equal rows count once. Trips without a readable bike, start and later stop are left out,
    and a trip that starts when another stops doesn't conflict with it. No pairs are made: a
    trip overlaps all trips that started before its stop, except those that stopped by its
    start. Both are running totals, taken within a bike's hour and carried over from earlier hours.
    """
    rides = trips.select(
        int32_from_text("bikeid").alias("bike_nk"), local_timestamp_from_text("starttime").alias("start_at"),
        local_timestamp_from_text("stoptime").alias("stop_at"), "start_station_id", "end_station_id",
        *[c.alias(n) for n, c in row_digest(trips.columns).items()],
    ).where("bike_nk IS NOT NULL AND stop_at > start_at").distinct()
    # At equal moments stops come before starts.
    ends = rides.selectExpr("*", "inline(array(struct(start_at AS moment, 1 AS starts), struct(stop_at AS moment, 0 AS starts)))")
    ends = ends.withColumn("hour", F.floor(epoch_micros("moment") / 3_600_000_000))
    is_start, is_stop = F.col("starts"), 1 - F.col("starts")
    hours = ends.groupBy("bike_nk", "hour").agg(F.sum(is_start).alias("started"), F.sum(is_stop).alias("stopped"))
    earlier = Window.partitionBy("bike_nk").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("bike_nk", "hour", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("started", "stopped")])
    so_far = Window.partitionBy("bike_nk", "hour").orderBy("moment", "starts")
    totals = ends.withColumns({"s": F.sum(is_start).over(so_far), "t": F.sum(is_stop).over(so_far)}).join(hours, ["bike_nk", "hour"])
    share = F.when(F.col("starts") == 1, -1 - F.col("t") - F.col("stopped")).otherwise(F.col("s") + F.col("started"))
    return (
        totals.groupBy(*rides.columns).agg(F.sum(share).alias("conflicts")).where("conflicts > 0")
        .select("bike_nk", "start_at", "stop_at", "start_station_id", "end_station_id", "conflicts")
    )


def daily_departures(fact: DataFrame) -> DataFrame:
    """Trips that left each station on each day."""
    known = fact.where(F.col("start_station_id").isNotNull() & F.col("start_date").isNotNull())
    return known.groupBy("start_station_id", "start_date").agg(F.count(F.lit(1)).alias("departures"))


def season_factors(monthly: dict[int, int], since: date, first_day: date, last_day: date) -> dict[int, float]:
    """Expected daily trips of each month (yyyymm) from ``first_day`` to ``last_day``, over the mean since ``since``.

    That is the month's level a year ago times the growth since then: the trips
    of all months that have a counterpart a year earlier, over those of the counterparts.
    """
    start, end = (d.year * 100 + d.month for d in (since, first_day))
    later = sum(n for m, n in monthly.items() if m - 100 >= start)
    earlier = sum(n for m, n in monthly.items() if m + 100 < end)
    growth = later / earlier if earlier else 1.0
    mean = sum(monthly.values()) / (first_day - since).days
    months = {d.year * 100 + d.month for d in (first_day + timedelta(i) for i in range((last_day - first_day).days + 1))}
    return {
        m: growth * monthly.get(m - 100, 0) / monthrange(m // 100 - 1, m % 100)[1] / mean if mean else 1.0
        for m in sorted(months)
    }


def demand_forecast(daily: DataFrame, stations: Dimension, since: date, first_day: date, last_day: date) -> DataFrame:
    """Departures to expect per station and day, beside those that happened.

    A station's mean from ``since`` up to ``first_day`` is scaled by the season of
    the whole fleet, as most stations have too few trips for a season of their
    own. ``since`` and ``first_day`` begin a month; the forecast needs a year of
    trips and reaches up to a year ahead.
    """
    code = lambda d: int(d.strftime("%Y%m%d"))
    past = daily.where(F.col("start_date").between(code(since), code(first_day) - 1))
    month = F.floor(F.col("start_date") / 100).cast("int")
    monthly = {r.month: r.trips for r in past.groupBy(month.alias("month")).agg(F.sum("departures").alias("trips")).collect()}
    factors = season_factors(monthly, since, first_day, last_day)
    season = F.create_map(*[F.lit(v) for pair in factors.items() for v in pair])
    means = past.groupBy("start_station_id").agg((F.sum("departures") / (first_day - since).days).alias("mean"))
    days = F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
    return (
        stations.frame.select(F.col("station_id").alias("start_station_id"), "station_nk")
        .join(means, "start_station_id", "left")
        .select("*", days.alias("day"))
        .withColumn("start_date", F.date_format("day", "yyyyMMdd").cast("int"))
        .join(daily, ["start_station_id", "start_date"], "left")
        .select(
            "station_nk", "start_date",
            F.coalesce(F.col("mean") * season[month], F.lit(0.0)).alias("predicted_departures"),
            F.coalesce("departures", F.lit(0)).cast("bigint").alias("actual_departures"),
        )
    )
