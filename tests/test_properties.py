"""Column rules against plain-Python versions of the same rule, on generated values."""

from __future__ import annotations

import math
from datetime import date, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.functions import capitalize_first, month_diff, parse_yyyymmdd
from strata.operators.cleanse import reconcile_amounts

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def py_parse(v):
    if v is None or not 10000000 <= v <= 99999999:
        return None
    try:
        return date(v // 10000, v // 100 % 100, v % 100)
    except ValueError:
        return None


def py_capitalize(v):
    if v is None:
        return "n/a"
    t = v.strip(" ")
    return "n/a" if t == "" else t[0].upper() + t[1:].lower()


def py_repair(s, q, p):
    def trunc(x):
        return None if x is None else int(math.trunc(x))
    if p is not None and q is not None and (s is None or s != q * abs(p)):
        sales = q * abs(p)
    else:
        sales = None if s is None else abs(s)
    if p is not None:
        price = abs(p)
    elif q is not None and q != 0:
        price = None if s is None else s / q
    else:
        price = None
    return trunc(sales), trunc(price)


int_dates = st.one_of(
    st.none(),
    st.integers(min_value=-99999999, max_value=199999999),
    st.builds(lambda y, m, d: y * 10000 + m * 100 + d,
              st.integers(1000, 9999), st.integers(0, 14), st.integers(0, 32)),
)
# Letters whose case mapping Java and Python share, plus a digit, a tab and spaces.
texts = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list(" aBcÉéñ1\t")), max_size=8))
amounts = st.one_of(st.none(), st.integers(-500, 500).map(float), st.floats(-500, 500, allow_nan=False).map(lambda x: round(x, 2)))
quantities = st.one_of(st.none(), st.integers(-3, 5))


@SETTINGS
@given(st.lists(int_dates, min_size=1, max_size=60))
def test_integer_dates_match_calendar(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v int")
    got = {r.i: r.d for r in df.select("i", parse_yyyymmdd("v").alias("d")).collect()}
    assert [got[i] for i in range(len(values))] == [py_parse(v) for v in values]


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=40))
def test_capitalization_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.c for r in df.select("i", capitalize_first("v").alias("c")).collect()}
    assert [got[i] for i in range(len(values))] == [py_capitalize(v) for v in values]


@SETTINGS
@given(st.lists(st.tuples(amounts, quantities, amounts), min_size=1, max_size=60))
def test_amount_repair_matches_rule(spark, rows):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, s double, q int, p double")
    got = {r.i: (r.s, r.p) for r in reconcile_amounts(df, "s", "q", "p").collect()}
    assert [got[i] for i in range(len(rows))] == [py_repair(*r) for r in rows]


@SETTINGS
@given(st.lists(st.tuples(st.dates(date(1900, 1, 1), date(2100, 1, 1)), st.integers(0, 4000)), min_size=1, max_size=40))
def test_month_boundaries_match_calendar(spark, pairs):
    rows = [(i, a, a + timedelta(days=n)) for i, (a, n) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "i int, a date, b date")
    got = {r.i: r.m for r in df.select("i", month_diff("a", "b").alias("m")).collect()}
    assert [got[i] for i, _, _ in rows] == [12 * (b.year - a.year) + b.month - a.month for _, a, b in rows]
