"""Surrogate keys reach the lines without a shuffle of the lines, whatever form the lookup takes."""

from __future__ import annotations

from collections import Counter

import pytest

from strata import jobs
from strata.operators.joins import BUDGET_SETTING, surrogate_join

# Made-up keys: negative, neighbouring, far apart, repeated and missing ones.
_IDS = [-129, -1, 0, 1, 127, 128, 129, 5_000_000_000]


@pytest.mark.parametrize("kind", ["bigint", "string"])
@pytest.mark.parametrize("budget", [1, 2_000, 1_000_000])
def test_surrogate_join_equals_plain_join(spark, kind, budget):
    pairs = [(k, i + 1) for i, k in enumerate([*_IDS, 1, 1, *range(200, 300)])]
    lookup = spark.createDataFrame([*pairs, (None, 999)], "id bigint, number bigint").selectExpr(f"CAST(id AS {kind}) AS id", "number")
    lines = spark.createDataFrame([(k, n) for n, k in enumerate([*_IDS, 1, 7, None, 250])], "k bigint, line int").selectExpr(f"CAST(k AS {kind}) AS k", "line")
    got = surrogate_join(lines, lookup, "k", "id", "number", budget=budget)
    assert got.columns == ["k", "line", "number"]
    assert Counter(got.collect()) == Counter(lines.join(lookup, lines.k == lookup.id, "left").drop("id").collect())


def test_fact_lines_stay_in_place_beyond_the_plain_broadcast_budget(spark, small_dir):
    customers = jobs.star_schema(spark, small_dir).dim_customers.count()
    spark.conf.set(BUDGET_SETTING, str(40 * customers))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (jobs.fact_sales, jobs.orphan_facts):
            plan = job(spark, small_dir)._jdf.queryExecution().sparkPlan().toString()
            # Lines are only shuffled to a lookup with salts.
            assert "__salt" not in plan and "__numbers" in plan
    finally:
        spark.conf.unset(BUDGET_SETTING)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
