"""Rules between columns against all sets of columns; forecasts against repeating the month before."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest

from strata import jobs
from strata.plans.demand import forecast_product_demand


def _expected(columns, rows, percent):
    for of in range(len(columns)):
        held = []
        for size in range(1, len(columns)):
            for by in combinations([i for i in range(len(columns)) if i != of], size):
                groups = defaultdict(Counter)
                for r in rows:
                    groups[tuple(r[i] for i in by)][r[of]] += 1
                broken = sum(c.total() - max(c.values()) for c in groups.values())
                if 100 * broken <= percent * len(rows) and not any(set(h) <= set(by) for h in held):
                    held.append(by)
                    yield ",".join(columns[i] for i in by), columns[of], broken, len(rows)


def test_forecast_rests_on_earlier_months(spark):
    sales = spark.createDataFrame([("p", date(2024, 1, 9), 4), ("p", date(2024, 1, 9), 4), ("p", date(2024, 2, 1), None), ("p", date(2024, 3, 5), 10),
                                   ("p", None, 99), ("unknown", date(2024, 2, 1), 7)], "sls_prd_key string, sls_order_dt date, sls_quantity int")
    products = spark.createDataFrame([("p",), ("p",), ("never sold",), (None,)], "prd_key string")
    rows = {(r[0], r[1].month): (r[2], r[3]) for r in forecast_product_demand(sales, products, date(2024, 2, 1), date(2024, 4, 1), (2, 1)).collect()}
    assert rows == {("p", 2): (0, 16 / 3), ("p", 3): (10, 8 / 3), ("p", 4): (None, 20 / 3),
                    ("never sold", 2): (0, 0), ("never sold", 3): (0, 0), ("never sold", 4): (None, 0)}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_forecast_beats_repeating_the_last_month(spark, request, folder):
    units, error, repeated = {}, 0, 0
    rows = jobs.forecast_product_demand(spark, request.getfixturevalue(folder)).collect()
    for r in rows:
        units[r["product_number"], 12 * r["month"].year + r["month"].month] = r["actual_units"]
    for r in rows:
        before = units.get((r["product_number"], 12 * r["month"].year + r["month"].month - 1))
        if before is not None and r["actual_units"] is not None:
            error += abs(r["forecast_units"] - r["actual_units"])
            repeated += abs(before - r["actual_units"])
    assert 0 < error < 0.95 * repeated
