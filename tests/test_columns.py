"""Column helpers agree with plain-Python definitions on generated inputs."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlens.functions import columns as C

SETTINGS = settings(max_examples=5, deadline=None)


def half_away(value: Fraction, places: int) -> Decimal:
    scaled = value * 10 ** places
    whole = (abs(scaled.numerator) * 2 + scaled.denominator) // (2 * scaled.denominator)
    sign = -1 if scaled < 0 else 1
    return Decimal(sign * whole) / Decimal(10 ** places)


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(-10**9, 10**9)),
                min_size=1, max_size=300))
def test_round_ratio_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [(r.n, r.d, r.r) for r in df.select("n", "d", C.round_ratio("n", "d", 2).alias("r")).collect()]
    for n, d, r in got:
        if d == 0:
            assert r is None
        else:
            assert r == half_away(Fraction(n, d), 2), (n, d, r)


UNIT = re.compile(r"[A-Za-z\s]")


def read_measure(text):
    if text is None or text == "null":
        return None
    stripped = UNIT.sub("", text)
    try:
        value = Decimal(stripped)
    except Exception:
        return None
    if not value.is_finite():
        return None
    return value.quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)


measures = st.one_of(
    st.none(), st.just("null"), st.just(""), st.just("km"), st.just("n/a"),
    st.builds(lambda n, u: f"{n}{u}", st.decimals(0, 9999, places=3, allow_nan=False),
              st.sampled_from(["", "km", " km", "mins", " minutes", "minute"])),
    st.builds(lambda n: f"{n}", st.integers(0, 500)),
)


@SETTINGS
@given(st.lists(measures, min_size=1, max_size=300))
def test_parse_measure_matches_definition(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", C.parse_measure("s").alias("v"), C.measure_unreadable("s").alias("bad")).collect()
    for r in rows:
        expected = read_measure(r.s)
        assert r.v == expected, r
        present = r.s is not None and r.s != "null"
        assert r.bad == (present and expected is None), r


@SETTINGS
@given(st.lists(st.dates(dt.date(2019, 1, 1), dt.date(2023, 12, 31)), min_size=1, max_size=300))
def test_week_numbers_truncate_toward_zero(spark, days):
    df = spark.createDataFrame([(d,) for d in days], "d date")
    anchor = dt.date(2021, 1, 1)
    for r in df.select("d", C.week_number("d", "2021-01-01").alias("w")).collect():
        diff = (r.d - anchor).days
        expected = int(diff / 7) + 1 if diff >= 0 else -((-diff) // 7) + 1
        assert r.w == expected


lists = st.one_of(st.none(), st.just(""), st.just("null"), st.just("NULL"), st.just(" "),
                  st.lists(st.integers(0, 40), min_size=1, max_size=15).map(lambda xs: ", ".join(map(str, xs))))


@SETTINGS
@given(st.lists(lists, min_size=1, max_size=300))
def test_topping_lists(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for r in df.select("s", C.split_list("s").alias("parts"), C.id_list("s").alias("ids")).collect():
        if r.s in (None, "", "null"):
            assert r.parts == [] and r.ids == []
        else:
            assert r.parts == r.s.split(", ")
            assert r.ids == [int(p) if p.strip().isdigit() and p == p.strip() else None for p in r.parts]


def test_weekday_and_week_start(spark):
    days = [dt.datetime(2021, 3, d, 12) for d in range(1, 15)]
    df = spark.createDataFrame([(d,) for d in days], "t timestamp_ntz")
    for r in df.select("t", C.sunday_first_weekday("t").alias("w"), C.monday_week_start("t").alias("m")).collect():
        assert r.w == (r.t.weekday() + 1) % 7
        assert r.m == r.t.date() - dt.timedelta(days=r.t.weekday())
