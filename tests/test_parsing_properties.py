"""The strict text readers against plain-Python versions of the same rules, on generated text."""

from __future__ import annotations

import re
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripmart.functions.parsing import (
    date_id,
    int32_from_text,
    is_layout_timestamp,
    local_timestamp_from_text,
    minute_code,
)

_INT = re.compile(r"[+-]?[0-9]+")
_TS = re.compile(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?")


def py_int32(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not _INT.fullmatch(t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def py_timestamp(text, trim=True, max_fraction=6, need_fraction=False):
    if text is None:
        return None
    t = text.strip(" ") if trim else text
    m = _TS.fullmatch(t)
    if not m or (need_fraction and m.group(7) is None) or (m.group(7) and len(m.group(7)) > max_fraction):
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None


blanks = st.sampled_from(["", " ", "  "])
int_texts = st.one_of(
    st.none(),
    st.builds(lambda a, s, n, b: f"{a}{s}{n}{b}", blanks, st.sampled_from(["", "+", "-"]),
              st.integers(0, 2**33).map(str), blanks),
    st.sampled_from(["abc", "1,204", "600.0", "NaN", "", " ", "+", "-", "1 2", "0x10", "\t5", "٣"]),
    st.text(alphabet="0123456789+- .,", max_size=12),
)
ts_texts = st.one_of(
    st.none(),
    st.builds(
        lambda a, y, mo, d, h, mi, s, frac, b: f"{a}{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}{frac}{b}",
        blanks, st.integers(1000, 2999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 24),
        st.integers(0, 60), st.integers(0, 60),
        st.one_of(st.just(""), st.text(alphabet="0123456789", min_size=1, max_size=8).map(lambda f: "." + f)),
        blanks,
    ),
    st.sampled_from(["03/08/2020 02:30", "2020-03-08T02:30:00", "2020-3-8 02:30:00", "2020-03-08", ""]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(int_texts, min_size=30, max_size=120))
def test_int32_from_text(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(int32_from_text("t")).collect()]
    assert got == [py_int32(t) for t in texts]


@settings(max_examples=5, deadline=None)
@given(st.lists(ts_texts, min_size=30, max_size=120))
def test_timestamps_and_codes(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    ts = local_timestamp_from_text("t")
    rows = df.select(ts.alias("ts"), date_id(ts).alias("d"), minute_code(ts).alias("m"),
                     is_layout_timestamp("t").alias("ok")).collect()
    for text, r in zip(texts, rows):
        want = py_timestamp(text)
        assert r.ts == want, text
        assert r.d == (want.year * 10000 + want.month * 100 + want.day if want else None)
        assert r.m == (want.hour * 100 + want.minute if want else None)
        assert r.ok == (py_timestamp(text, trim=False, max_fraction=4, need_fraction=True) is not None), text
