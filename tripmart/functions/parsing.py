"""Strict text parsing for raw trip columns.

Trip extracts arrive as text. These expressions read them without ever
raising (ANSI mode stays on for the caller) and without depending on the
session time zone: timestamps are read as ``timestamp_ntz`` and split with
field functions, never with ``date_format``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All patterns end with \z, as $ would also match in front of a final line break.

# An optional sign followed by ASCII digits, after trimming blanks.
INT_TEXT = r"\A[+-]?[0-9]+\z"

# 'yyyy-MM-dd HH:mm:ss' with an optional fraction of one to six digits.
TIMESTAMP_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

# The layout the source system promises: a fraction of one to four digits.
LAYOUT_TIMESTAMP_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,4}\z"

# A calendar date written as yyyy-MM-dd.
DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int32_from_text(c: Column | str) -> Column:
    """Trimmed optional sign and digits within 32-bit range, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INT_TEXT), t.try_cast("int"))


def local_timestamp_from_text(c: Column | str) -> Column:
    """Trimmed 'yyyy-MM-dd HH:mm:ss[.f{1,6}]' as a zone-free timestamp, else NULL.

    Impossible dates and times (Feb 30, hour 24) give NULL as well.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(TIMESTAMP_TEXT), t.try_cast("timestamp_ntz"))


def is_layout_timestamp(c: Column | str) -> Column:
    """True if the untrimmed text is exactly 'yyyy-MM-dd HH:mm:ss.' and 1-4 digits
    forming a real date and time; False otherwise, NULL included."""
    x = _col(c)
    ok = x.rlike(LAYOUT_TIMESTAMP_TEXT) & x.try_cast("timestamp_ntz").isNotNull()
    return F.coalesce(ok, F.lit(False))


def is_valid_date_text(c: Column | str) -> Column:
    """True if the text is exactly yyyy-MM-dd with a real calendar date."""
    x = _col(c)
    ok = x.rlike(DATE_TEXT) & x.try_cast("date").isNotNull()
    return F.coalesce(ok, F.lit(False))


def date_id(d: Column | str) -> Column:
    """yyyymmdd as an int, from a date or zone-free timestamp."""
    x = _col(d)
    return (F.year(x) * 10000 + F.month(x) * 100 + F.dayofmonth(x)).cast("int")


def minute_code(ts: Column | str) -> Column:
    """hour*100 + minute of a zone-free timestamp; seconds are cut, never rounded."""
    x = _col(ts)
    return (F.hour(x) * 100 + F.minute(x)).cast("int")


def day_minutes(ts: Column | str) -> Column:
    """Minutes since midnight (0-1439) of a zone-free timestamp."""
    x = _col(ts)
    return (F.hour(x) * 60 + F.minute(x)).cast("int")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-free timestamp, read from its fields.

    Unlike a cast to a zoned timestamp, this never moves a wall-clock time
    that falls in a daylight-saving gap of the session time zone.
    """
    x = _col(ts)
    seconds = F.extract(F.lit("SECOND"), x)
    return (
        F.unix_date(x.cast("date")).cast("bigint") * F.lit(86_400_000_000)
        + F.hour(x).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(x).cast("bigint") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("bigint")
    )
