"""Literal expected rows at the limits of single rules."""

from __future__ import annotations

import os
import time
from types import SimpleNamespace

import pytest

from strata import jobs
from strata.operators.cleanse import conform_schema
from strata.operators.profile import formatted_key_gaps
from strata.plans.silver import silver_locations
from strata.plans.trends import customer_lifetime_by_cohort, product_cost_bands, yearly_product_performance
from strata.schemas import BRONZE, LOCATIONS, SALES, SILVER_SCHEMAS
from strata.session import run_dir
from strata.sources.warehouse import Warehouse
from strata.streaming.sales import ingest_sales_files


def test_long_ids_are_not_cut(spark):
    rows = [(100000000, "AW100000000"), (100000002, "AW100000002"), (100000003, "AW100000003")]
    df = spark.createDataFrame(rows, "id long, key string")
    assert [r[0] for r in formatted_key_gaps(df, "id", "key", "AW", 8).collect()] == ["AW100000001"]


def test_a_cost_of_1000_is_in_the_band_that_ends_there(spark):
    products = spark.createDataFrame([(1, 99), (2, 100), (3, 500), (4, 1000), (5, 1001)], "product_key long, cost int")
    rows = {tuple(r) for r in product_cost_bands(SimpleNamespace(product_rows=products)).collect()}
    assert rows == {("500-1000", 2), ("Below 100", 1), ("100-500", 1), ("Above 1000", 1)}


def test_a_missing_year_has_no_previous_sales(spark):
    sales = spark.createDataFrame([(1, "2020-05-01", 10), (1, "2021-05-01", 20), (1, "2023-05-01", 30)],
                                  "product_key long, order_date string, sales_amount int")
    star = SimpleNamespace(fact_sales=sales.selectExpr("product_key", "date(order_date) AS order_date", "sales_amount"),
                           dim_products=spark.createDataFrame([(1, "Bike")], "product_key long, product_name string"))
    rows = [(r["order_year"], r["py_sales"], r["py_change"]) for r in yearly_product_performance(star).collect()]
    assert rows == [(2020, None, None), (2021, 10, "Increase"), (2023, None, None)]


def test_only_loads_check_text_width(spark):
    long = "x" * 51
    cleaned = silver_locations(spark.createDataFrame([("AW-1", long)], "cid string, cntry string"))
    assert cleaned.first()["cntry"] == long
    with pytest.raises(Exception, match="longer than 50"):
        conform_schema(cleaned, SILVER_SCHEMAS[LOCATIONS]).collect()


def test_late_files_land(spark, tmp_path):
    head = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price\n"
    landing, state = str(tmp_path), run_dir(spark, "late-state")
    warehouse = Warehouse(spark, run_dir(spark, "late"), namespace="late_")
    for number, age_days in ((1, 0), (2, 10)):
        file = tmp_path / f"{number}.csv"
        file.write_text(f"{head}SO{number},P,1,20240101,20240102,20240103,5,1,5\n")
        os.utime(file, (time.time() - 86_400 * age_days,) * 2)
        ingest_sales_files(spark, landing, warehouse, state).awaitTermination()
    assert {r["sls_ord_num"] for r in warehouse.table(BRONZE, SALES).collect()} == {"SO1", "SO2"}


def test_cohorts_skip_months_without_sales_and_unknown_customers(spark):
    rows = [(1, "2024-01-31", 5), (1, "2024-03-01", 7), (2, "2024-01-02", 1), (3, "2024-03-09", None), (None, "2024-02-01", 9), (1, None, 9)]
    sales = spark.createDataFrame(rows, "customer_key long, order_date string, sales_amount int")
    star = SimpleNamespace(fact_sales=sales.withColumn("order_date", sales.order_date.cast("date")))
    found = [(str(r[0]), str(r[1]), *r[2:]) for r in customer_lifetime_by_cohort(star).collect()]
    assert found == [("2024-01-01", "2024-01-01", 0, 2, 2, 6), ("2024-01-01", "2024-03-01", 2, 2, 1, 7), ("2024-03-01", "2024-03-01", 0, 1, 1, None)]


def test_jobs_write_and_publish_what_they_return(spark, small_dir):
    for _ in range(2):  # the second run replaces the first
        locations = jobs.silver_locations(spark, small_dir).count()
        assert spark.table("silver.erp_loc_a101").count() == locations
    facts = jobs.fact_sales(spark, small_dir).count()
    assert spark.table("fact_sales").count() == facts
    assert spark.table("dim_customers").count() and spark.table("dim_products").count()
