"""Profiles whose result is not one exact value: checked by property."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata import jobs


def test_approximate_median_within_one_percent_of_rank(spark, odd_dir):
    out = {(r.table_name, r.column_name): r for r in jobs.approx_numeric_profile(spark, odd_dir).collect()}
    assert set(out) == {("crm_prd_info", "prd_cost"), ("crm_sales_details", "sls_sales"), ("crm_sales_details", "sls_price")}
    for (table, column), row in out.items():
        values = sorted(r[0] for r in spark.read.parquet(f"{odd_dir}/{table}.parquet").select(column).dropna().collect())
        n = len(values)
        true_rank = (n - 1) / 2
        ranks = [i for i, v in enumerate(values) if v == row.median_value]
        assert ranks, f"{column}: median {row.median_value} is not a value of the column"
        assert min(abs(i - true_rank) for i in ranks) <= 0.01 * n + 1
        assert row.min_value == values[0] and row.max_value == values[-1]
        assert abs(row.mean_value - sum(values) / n) < 1e-6 * max(1.0, abs(row.mean_value))


def test_exact_median_interpolates(spark):
    from strata.operators.profile import numeric_profile
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "c double")
    r = numeric_profile(df, "t", "c").first()
    assert (r.min_value, r.mean_value, r.median_value, r.max_value) == (1.0, 4.25, 3.0, 10.0)
    for values, median in (([3.0, 1.0, 1.0], 1.0), ([5.0], 5.0), ([2.0, 2.0, 8.0, 9.0], 5.0), ([], None), ([None], None)):
        profile = numeric_profile(spark.createDataFrame([(v,) for v in values], "c double"), "t", "c")
        assert profile.first().median_value == median
        assert "percentile" not in profile._jdf.queryExecution().toString()
    r = numeric_profile(df, "t", "c", mean="truncated", median=None).first()
    assert (r.mean_value, r.median_value) == (4.0, None)


def test_scorecard_matches_single_checks(spark, odd_dir):
    card = {(r.table_name, r.check_name): r.violations for r in jobs.quality_scorecard(spark, odd_dir).collect()}
    assert card[("crm_cust_info", "null_cst_id")] == jobs.null_rows(spark, odd_dir).count()
    assert card[("crm_sales_details", "non_positive_amounts")] == jobs.range_violations(spark, odd_dir).count()
    assert card[("crm_sales_details", "order_chronology")] == jobs.chronology_violations(spark, odd_dir).count()
    mismatches = jobs.mismatch_rows(spark, odd_dir).where(F.col("rule") == "sales_vs_quantity_price").count()
    assert card[("crm_sales_details", "sales_mismatch")] == mismatches


def test_key_shapes_are_counted_without_sorting_the_rows(spark):
    from strata.operators.profile import key_format_profile
    df = spark.createDataFrame([("SO2",), ("SO1",), ("s-1",), (None,), ("SO1",)], "k string")
    shapes = key_format_profile(df, "t", ["k"])
    assert sorted(map(tuple, shapes.collect())) == [("t", "k", "A-9", 1, "s-1"), ("t", "k", "AA9", 3, "SO1")]
    assert "Sort" not in shapes._jdf.queryExecution().executedPlan().toString()


def test_whole_rows_are_dealt_before_they_are_combined(spark):
    from strata.operators.profile import row_uniqueness
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (1, None), (None, "a")], "n int, t string")
    found = row_uniqueness(df, "t")
    assert tuple(found.first()) == ("t", 5, 3)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.index("REPARTITION_BY_COL")
