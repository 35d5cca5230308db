"""Invariants of the star: gap-free keys, row conservation, report totals."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from strata import jobs
from strata.operators.keys import assign_surrogate_keys


def test_keys_are_one_to_n_under_any_partitioning(spark):
    # Many partitions, heavy ties on the first order column and NULLs.
    df = spark.range(0, 5000, numPartitions=13).select(
        (F.col("id") % 7).alias("a"), F.when(F.col("id") % 11 == 0, None).otherwise(F.col("id")).alias("b"))
    keyed = assign_surrogate_keys(df.repartition(9), [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()], "k")
    expected = df.withColumn("k", F.row_number().over(Window.orderBy(F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first())))
    assert keyed.count() == 5000
    assert keyed.select(F.min("k"), F.max("k"), F.count_distinct("k")).first() == (1, 5000, 5000)
    assert keyed.exceptAll(expected.select("k", "a", "b")).count() == 0


def test_keys_of_an_empty_table(spark):
    df = spark.createDataFrame([], "a int")
    assert assign_surrogate_keys(df, [F.col("a")], "k").count() == 0


def test_fact_has_one_row_per_line_and_matching_pair(spark, odd_dir):
    star = jobs.star_schema(spark, odd_dir)
    sales = spark.read.parquet(f"{odd_dir}/crm_sales_details.parquet")
    # Expected rows: each line times max(1, product matches) times max(1, customer matches).
    p = star.dim_products.groupBy(F.col("product_number").alias("sls_prd_key")).agg(F.count(F.lit(1)).alias("np"))
    c = star.dim_customers.groupBy(F.col("customer_id").alias("sls_cust_id")).agg(F.count(F.lit(1)).alias("nc"))
    expected = (sales.join(p, "sls_prd_key", "left").join(c, "sls_cust_id", "left")
                .agg(F.sum(F.greatest(F.coalesce("np", F.lit(0)), F.lit(1)) * F.greatest(F.coalesce("nc", F.lit(0)), F.lit(1))))
                .first()[0])
    assert star.fact_sales.count() == expected >= sales.count()


def test_customer_report_sales_equal_dated_fact_sales(spark, small_dir):
    star = jobs.star_schema(spark, small_dir)
    report = jobs.report_customers(spark, small_dir)
    dated = star.fact_sales.where(F.col("order_date").isNotNull()).agg(F.sum("sales_amount")).first()[0]
    assert report.agg(F.sum("total_sales")).first()[0] == dated


def test_dimension_keys_unique_and_dense(spark, small_dir):
    star = jobs.star_schema(spark, small_dir)
    for dim, key in ((star.dim_customers, "customer_key"), (star.dim_products, "product_key")):
        n = dim.count()
        assert dim.select(F.min(key), F.max(key), F.count_distinct(key)).first() == (1, n, n)
