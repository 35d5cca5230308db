"""Date rules: integer dates and calendar-boundary differences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_yyyymmdd(c: Column | str) -> Column:
    """Read an integer ``yyyymmdd`` date.

    Only a value of exactly eight digits that names a real calendar day gives a
    date; 0, other lengths and impossible days such as month 13 give NULL.
    The parts are taken arithmetically and checked against the month's last
    day before ``make_date`` runs, so no string is formatted or parsed and no
    invalid date ever reaches ``make_date``.
    """
    v = _col(c)
    year = F.floor(v / 10000).cast("int")
    month = (F.floor(v / 100) % 100).cast("int")
    day = (v % 100).cast("int")
    month_end = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(
        v.between(10000000, 99999999) & month.between(1, 12),
        F.when(day.between(F.lit(1), month_end), F.make_date(year, month, day)),
    )


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Month boundaries crossed from ``start`` to ``end``: 31 Jan to 1 Feb is 1."""
    s, e = _col(start), _col(end)
    return (F.lit(12) * (F.year(e) - F.year(s)) + F.month(e) - F.month(s)).cast("int")


def year_diff(start: Column | str, end: Column | str) -> Column:
    """Year boundaries crossed from ``start`` to ``end``."""
    return (F.year(_col(end)) - F.year(_col(start))).cast("int")
