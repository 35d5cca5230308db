"""Multiset comparison of a Spark result with DuckDB rows."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, str, date, datetime)):
        return v
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in values)


def duck_rows(con, sql: str, drop: tuple[str, ...] = ()):
    rel = con.sql(sql)
    cols = [c for c in rel.columns]
    keep = [i for i, c in enumerate(cols) if c not in drop]
    return [cols[i] for i in keep], [tuple(r[i] for i in keep) for r in rel.fetchall()]


def spark_rows(df: DataFrame, drop: tuple[str, ...] = ()):
    cols = [c for c in df.columns if c not in drop]
    return cols, [tuple(r) for r in df.select(*cols).collect()]


def assert_same(df: DataFrame, con, sql: str, drop: tuple[str, ...] = ()) -> int:
    """Assert equal column names and equal row multisets; return the row count."""
    s_cols, s_rows = spark_rows(df, drop)
    d_cols, d_rows = duck_rows(con, sql, drop)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s, d = rows_of(s_rows), rows_of(d_rows)
    if s != d:
        only_s = list((s - d).elements())[:5]
        only_d = list((d - s).elements())[:5]
        raise AssertionError(f"rows differ ({len(s_rows)} vs {len(d_rows)}); only in Spark: {only_s}; only in DuckDB: {only_d}")
    return len(s_rows)
