"""Sales over time, shares of the whole and segment sizes.

Built on the same star as the exploration queries and the customer report.
Windows here are partitioned by product, so each task sees one product's few
years; shares use a scalar subquery for the grand total instead of a window
over all rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import month_diff
from strata.plans import reports
from strata.plans.star import Star


def sales_trend_by_month(star: Star) -> DataFrame:
    """Sales, purchasing customers and units per order month, oldest first."""
    dated = star.fact_sales.where(F.col("order_date").isNotNull())
    return (dated.groupBy(F.trunc("order_date", "month").alias("order_month"))
            .agg(F.sum("sales_amount").cast("long").alias("total_sales"),
                 F.count_distinct("customer_key").alias("total_customers"),
                 F.sum("quantity").cast("long").alias("total_quantity"))
            .orderBy("order_month"))


def category_share(star: Star) -> DataFrame:
    """Each category's sales and its percentage of all sales (two decimals), largest first.

    Orphan lines form the NULL category, as in the other sales queries.
    """
    by_key = star.fact_sales.groupBy("product_key").agg(F.sum("sales_amount").alias("s"))
    cats = star.dim_products.select(F.col("product_key").alias("__key"), "category")
    by_cat = (by_key.join(cats, by_key.product_key == cats["__key"], "left")
              .groupBy("category").agg(F.sum("s").cast("long").alias("total_sales")))
    grand = by_cat.agg(F.sum("total_sales")).scalar()
    share = F.round(F.try_divide(F.col("total_sales").cast("double") * 100, grand), 2)
    return (by_cat.withColumn("percentage_of_total", share)
            .orderBy(F.col("total_sales").desc_nulls_last(), F.col("category").asc_nulls_first()))


def customer_segments_summary(star: Star, as_of: date) -> DataFrame:
    """Number of report customers per spending segment, largest first.

    Order lines without a known customer form a report row, but no customer.
    """
    report = reports.report_customers(star, as_of)
    return (report.where("customer_key IS NOT NULL").groupBy("segment_spending").agg(F.count(F.lit(1)).alias("total_customers"))
            .orderBy(F.col("total_customers").desc(), "segment_spending"))


def yearly_product_performance(star: Star) -> DataFrame:
    """Each product's sales per year against its own average year and its previous year.

    Only lines with an order date and a known product count.  The average is
    the product's mean yearly sales over the years it sold, truncated to an
    integer; a product without sales in the year before has no
    previous-year figure.
    """
    lines = star.fact_sales.where(F.col("order_date").isNotNull() & F.col("product_key").isNotNull())
    by_key = lines.groupBy(F.year("order_date").alias("order_year"), "product_key").agg(F.sum("sales_amount").alias("s"))
    names = star.dim_products.select(F.col("product_key").alias("__key"), "product_name")
    yearly = (by_key.join(names, by_key.product_key == names["__key"], "inner")
              .groupBy("order_year", "product_name").agg(F.sum("s").cast("long").alias("current_sales")))
    per_product = Window.partitionBy("product_name")
    avg_sales = F.avg("current_sales").over(per_product).cast("long")
    by_year = per_product.orderBy("order_year")
    py_sales = F.when(F.lag("order_year").over(by_year) == F.col("order_year") - 1, F.lag("current_sales").over(by_year))
    out = yearly.withColumns({"avg_sales": avg_sales, "py_sales": py_sales})
    diff_avg = F.col("current_sales") - F.col("avg_sales")
    diff_py = F.col("current_sales") - F.col("py_sales")
    return out.select(
        "order_year", "product_name", "current_sales", "avg_sales",
        diff_avg.alias("diff_avg"),
        F.when(diff_avg > 0, "Above Avg").when(diff_avg < 0, "Below Avg").when(diff_avg == 0, "Avg").alias("avg_change"),
        "py_sales",
        diff_py.alias("diff_py"),
        F.when(diff_py > 0, "Increase").when(diff_py < 0, "Decrease").when(diff_py == 0, "No Change").alias("py_change"),
    ).orderBy(F.col("product_name").asc_nulls_first(), "order_year")


def cumulative_sales(star: Star) -> DataFrame:
    """Monthly sales with a running total and a moving average price, restarting each year.

    The window runs over the monthly totals partitioned by year, so each task
    holds at most twelve rows per year.
    """
    dated = star.fact_sales.where(F.col("order_date").isNotNull())
    monthly = (dated.groupBy(F.trunc("order_date", "month").alias("order_month"))
               .agg(F.sum("sales_amount").cast("long").alias("total_sales"), F.avg("price").alias("__avg_price")))
    by_year = Window.partitionBy(F.year("order_month")).orderBy("order_month").rowsBetween(Window.unboundedPreceding, 0)
    return (monthly.select(
        "order_month",
        "total_sales",
        F.sum("total_sales").over(by_year).cast("long").alias("running_total_sales"),
        F.round("__avg_price", 2).alias("avg_price"),
        F.round(F.avg("__avg_price").over(by_year), 2).alias("moving_average_price"),
    ).orderBy("order_month"))


def customer_lifetime_by_cohort(star: Star) -> DataFrame:
    """Sales of each cohort, the customers who first ordered in one month, in every month in which it ordered.

    Lines without an order date or a known customer are left out.  The fact is
    reduced to one row per customer and month first, so a window sees one
    customer's months, or one cohort's.
    """
    lines = star.fact_sales.where(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
    monthly = lines.groupBy("customer_key", F.trunc("order_date", "month").alias("order_month")).agg(F.sum("sales_amount").alias("s"))
    cohorts = (monthly.withColumn("cohort_month", F.min("order_month").over(Window.partitionBy("customer_key")))
               .groupBy("cohort_month", "order_month")
               .agg(F.count("*").alias("active_customers"), F.sum("s").cast("long").alias("total_sales")))
    # All customers of a cohort order in its first month.
    in_first = F.when(F.col("order_month") == F.col("cohort_month"), F.col("active_customers"))
    return cohorts.select(
        "cohort_month", "order_month", month_diff("cohort_month", "order_month").alias("months_since_first"),
        F.max(in_first).over(Window.partitionBy("cohort_month")).alias("cohort_customers"), "active_customers", "total_sales",
    ).orderBy("cohort_month", "order_month")


# Cost bands of current products: (exclusive upper bound, label); from 500 to 1000 inclusive is the next band.
COST_BANDS: tuple[tuple[int, str], ...] = ((100, "Below 100"), (500, "100-500"))
UPPER_COST_BAND = (1000, "500-1000")
TOP_COST_BAND = "Above 1000"


def product_cost_bands(star: Star) -> DataFrame:
    """Number of current products per cost band, largest first."""
    cost = F.col("cost")
    band = F.when(cost.isNull(), F.lit("n/a"))
    for bound, label in COST_BANDS:
        band = band.when(cost < bound, F.lit(label))
    band = band.when(cost <= UPPER_COST_BAND[0], F.lit(UPPER_COST_BAND[1])).otherwise(F.lit(TOP_COST_BAND))
    return (star.product_rows.groupBy(band.alias("cost_range")).agg(F.count("*").alias("total_products"))
            .orderBy(F.col("total_products").desc(), "cost_range"))
