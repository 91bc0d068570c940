"""Attributes of the generated calendar and clock dimensions.

Every attribute is a built-in Spark expression over a date ``d`` or a minute
of the day ``n``, so the dimensions are generated by ``spark.range`` and one
projection, with no Python in the tasks. Month and day names are English.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quarter names in quarter order.
QUARTER_NAMES = ("First", "Second", "Third", "Fourth")


def day_suffix(d: Column) -> Column:
    """'1st', '2nd', '3rd', '4th', ..., '11th', '21st', '22nd', '23rd', '31st'."""
    day = F.dayofmonth(d)
    suffix = (
        F.when(day.isin(1, 21, 31), "st")
        .when(day.isin(2, 22), "nd")
        .when(day.isin(3, 23), "rd")
        .otherwise("th")
    )
    return F.concat(day.cast("string"), suffix)


def date_attributes(d: Column) -> list[Column]:
    """The 25 columns of the calendar dimension, in table order."""
    weekday = F.weekday(d)  # 0 = Monday
    quarter_start = F.trunc(d, "quarter")
    iso_year = F.extract(F.lit("YEAROFWEEK"), d)
    return [
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_id"),
        d.alias("date_actual"),
        day_suffix(d).alias("day_suffix"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofyear(d).alias("day_of_year"),
        (F.floor((F.dayofmonth(d) - 1) / 7) + 1).cast("int").alias("week_of_month"),
        F.weekofyear(d).alias("week_of_year"),
        F.format_string("%d-W%02d", iso_year, F.weekofyear(d)).alias("week_of_year_iso"),
        F.month(d).alias("month_actual"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_abbreviated"),
        F.quarter(d).alias("quarter_actual"),
        F.element_at(F.array(*[F.lit(q) for q in QUARTER_NAMES]), F.quarter(d)).alias("quarter_name"),
        F.year(d).alias("year_actual"),
        F.date_sub(d, weekday).alias("first_day_of_week"),
        F.date_add(d, 6 - weekday).alias("last_day_of_week"),
        F.trunc(d, "month").alias("first_day_of_month"),
        F.last_day(d).alias("last_day_of_month"),
        quarter_start.alias("first_day_of_quarter"),
        F.last_day(F.add_months(quarter_start, 2)).alias("last_day_of_quarter"),
        F.make_date(F.year(d), F.lit(1), F.lit(1)).alias("first_day_of_year"),
        F.make_date(F.year(d), F.lit(12), F.lit(31)).alias("last_day_of_year"),
        F.date_format(d, "MMyyyy").alias("mmyyyy"),
        F.date_format(d, "MMddyyyy").alias("mmddyyyy"),
        F.when(weekday >= 5, "weekend").otherwise("weekday").alias("weekend_indr"),
    ]


def time_attributes(n: Column) -> list[Column]:
    """The 8 columns of the clock dimension for minute of day ``n`` (0-1439)."""
    h = F.floor(n / 60).cast("int")
    m = (n % 60).cast("int")
    return [
        (h * 100 + m).cast("int").alias("time_id"),
        F.format_string("%02d:%02d:00", h, m).alias("time_actual"),
        F.format_string("%02d", h).alias("hours_24"),
        F.format_string("%02d", (h + 11) % 12 + 1).alias("hours_12"),
        F.format_string("%02d", m).alias("hour_minutes"),
        n.cast("int").alias("day_minutes"),
        F.when(h < 12, "AM").otherwise("PM").alias("day_time_name"),
        F.when(h.between(7, 19), "Day").otherwise("Night").alias("day_night"),
    ]
