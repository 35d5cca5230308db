"""Plan shape: no Python in the hot path, no unbounded single-task windows,
pruned and pushed-down scans, and lookups broadcast only when proven small."""

from __future__ import annotations

import re

import pytest

from strata import jobs
from strata.plans.silver import silver_customers
from strata.sources.raw import raw_table

_NAMES = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
          and getattr(getattr(jobs, n), "__module__", "") == "strata.jobs"
          and n not in {"silver_tables", "star_schema", "open_warehouse", "load_silver", "publish_gold", "load_bronze", "refresh_warehouse"}]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", _NAMES)
def test_no_python_and_no_unbounded_global_window(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # A window without partition keys runs in one task; it is only allowed over a limited input.
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if re.search(r"\bWindow \[.*\], \[\], \[", line):
            below = "\n".join(lines[i + 1:])
            assert "Limit" in below or "TakeOrderedAndProject" in below, f"{name}: global window over unbounded input"


@pytest.mark.parametrize("name, tables", [("distinct_countries", {"crm_cust_info", "erp_cust_az12", "erp_loc_a101"}),
                                          ("customers_by_gender", {"crm_cust_info", "erp_cust_az12", "erp_loc_a101"}),
                                          ("order_date_range", {"crm_sales_details"})])
def test_queries_without_keys_store_nothing(spark, small_dir, monkeypatch, name, tables):
    # Both modules that sort and checkpoint whole tables fail here.
    monkeypatch.delattr("strata.operators.keys.stable_sort")
    monkeypatch.delattr("strata.operators.cleanse.stable_sort")
    df = getattr(jobs, name)(spark, small_dir)
    assert {f.rsplit("/", 1)[1].removesuffix(".parquet") for f in df.inputFiles()} <= tables
    assert df.count()


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.date_validity_counts(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas == ["sls_order_dt:int,sls_ship_dt:int,sls_due_dt:int"]


def test_fact_lookups_broadcast_small_dimensions(spark, small_dir):
    plan = _plan(jobs.fact_sales(spark, small_dir))
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


def test_fact_lookups_shuffle_when_over_budget(spark, small_dir):
    from strata.operators.joins import BUDGET_SETTING
    spark.conf.set(BUDGET_SETTING, "1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs.fact_sales(spark, small_dir)._jdf.queryExecution().sparkPlan().toString()
        # Both dimension lookups shuffle; the only broadcasts are the hot-key tables of the salting.
        assert plan.count("SortMergeJoin") == 2
        for line in plan.splitlines():
            if "BroadcastHashJoin" in line:
                assert "__hot_key" in line
    finally:
        spark.conf.unset(BUDGET_SETTING)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_dedup_limits_rows_per_key_before_shuffle(spark, small_dir):
    plan = _plan(silver_customers(raw_table(spark, small_dir, "crm_cust_info")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_salted_join_equals_plain_join_on_skewed_keys(spark):
    from pyspark.sql import functions as F
    from strata.operators.joins import salted_join
    # One key holds a third of the rows, another a sixth; a share of rows has no key.
    left = spark.range(0, 6000, numPartitions=6).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).when(F.col("id") % 6 == 1, F.lit(2))
        .when(F.col("id") % 12 == 5, F.lit(None)).otherwise(F.col("id")).alias("k"),
        F.col("id").alias("v"))
    right = spark.range(0, 3000).select(F.col("id").alias("rk"), (F.col("id") * 10).alias("attr"))
    right = right.unionByName(right.where("rk = 2"))  # a repeated lookup key multiplies rows
    salted = salted_join(left, right, "k", "rk", "left", target_tasks=8)
    plain = left.join(right, left.k == right.rk, "left")
    assert salted.columns == plain.columns
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0


def test_salted_path_gives_same_star_results(spark, odd_dir):
    from strata.operators.joins import BUDGET_SETTING
    from strata.plans import reports, quality

    def results():
        star = jobs.star_schema(spark, odd_dir)
        return (star.fact_sales.collect(), reports.report_customers(star, jobs.AS_OF).collect(),
                quality.orphan_facts(star).count())

    broadcast_run = results()
    spark.conf.set(BUDGET_SETTING, "1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        salted_run = results()
    finally:
        spark.conf.unset(BUDGET_SETTING)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(map(tuple, salted_run[0]), key=repr) == sorted(map(tuple, broadcast_run[0]), key=repr)
    assert sorted(map(tuple, salted_run[1]), key=repr) == sorted(map(tuple, broadcast_run[1]), key=repr)
    assert salted_run[2] == broadcast_run[2]


def test_broadcast_proof_measures_text_and_rows(spark):
    from pyspark.sql import functions as F
    from strata.operators.joins import fits_broadcast
    df = spark.range(0, 1000).select(F.col("id"), F.repeat(F.lit("é"), 100).alias("t"))
    # 1000 rows x (32 fixed + 200 text bytes) = 232,000 bytes; half the budget is headroom.
    assert fits_broadcast(df, budget=500_000)
    assert not fits_broadcast(df, budget=400_000)
    assert not fits_broadcast(spark.range(0, 10**9), budget=1_000_000)


@pytest.mark.parametrize("name", ["report_customers", "report_products", "sales_by_category", "top_customers"])
def test_fact_is_aggregated_before_attributes_join(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    lines = plan.splitlines()
    # The join that attaches attributes matches on the renamed dimension key.
    join_at = next(i for i, line in enumerate(lines) if "Join" in line and "__" in line and "key" in line)
    scan_at = next(i for i, line in enumerate(lines) if "crm_sales_details" in line)
    assert join_at < scan_at
    assert any("HashAggregate" in line for line in lines[join_at + 1:scan_at]), "fact joined before aggregation"
