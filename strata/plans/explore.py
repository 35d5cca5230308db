"""Exploration of the star: dimensions, magnitudes, rankings and date ranges.

Queries that need dimension attributes first aggregate the fact by its
surrogate key (a partial aggregate on every map task, so hot keys and the NULL
key of orphan lines shrink to one row per task before the shuffle), then join
the attributes to that key-grain result, which is never larger than the
dimension.  A NULL or unmatched key gives NULL attributes, so orphan lines form
a group of their own.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import month_diff, year_diff
from strata.plans.star import CUSTOMER_ORDER, Star


def _desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_first()


def _fact_by_key(star: Star, key: str, measures: dict[str, Column]) -> DataFrame:
    return star.fact_sales.groupBy(key).agg(*[m.alias(n) for n, m in measures.items()])


def _with_attributes(by_key: DataFrame, dim: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Attach dimension attributes to a key-grain aggregate; both sides are dimension-sized."""
    lookup = dim.select(F.col(key).alias("__dim_key"), *attrs)
    return by_key.join(lookup, by_key[key] == lookup["__dim_key"], "left").drop("__dim_key")


def _sales_by_product_name(star: Star) -> DataFrame:
    by_key = _fact_by_key(star, "product_key", {"total_sales": F.sum("sales_amount")})
    named = _with_attributes(by_key, star.dim_products, "product_key", ["product_name"])
    return named.groupBy("product_name").agg(F.sum("total_sales").alias("total_sales"))


def _customer_totals(star: Star, name: str, measure: Column) -> DataFrame:
    by_key = _fact_by_key(star, "customer_key", {name: measure})
    named = _with_attributes(by_key, star.dim_customers, "customer_key", ["first_name", "last_name"])
    return named.select("customer_key", "first_name", "last_name", name)


def distinct_countries(star: Star) -> DataFrame:
    """Distinct customer countries, NULL and 'n/a' included."""
    return star.customer_rows.select("country").distinct()


def distinct_categories(star: Star) -> DataFrame:
    """Distinct product categories, NULL (no category row) included."""
    return star.product_rows.select("category").distinct()


def product_hierarchy(star: Star) -> DataFrame:
    """Distinct category, subcategory and product name, sorted with NULLs first."""
    cols = ["category", "subcategory", "product_name"]
    return star.product_rows.select(*cols).distinct().orderBy(*[_asc(c) for c in cols])


def oldest_youngest_customers(star: Star, as_of: date) -> DataFrame:
    """Everyone born on the earliest birth date, then everyone on the latest.

    Each in the order of their keys, which needs no keys.  The bounds are one
    global aggregate row, broadcast into an equi-join.
    If both dates are equal, each such customer appears twice.
    """
    dim = star.customer_rows
    bounds = dim.agg(F.min("birthdate").alias("bd_min"), F.max("birthdate").alias("bd_max"))
    sides = bounds.select(
        F.explode(F.array(
            F.struct(F.lit(0).alias("side"), F.col("bd_min").alias("bd")),
            F.struct(F.lit(1).alias("side"), F.col("bd_max").alias("bd")),
        )).alias("s")
    ).select("s.side", "s.bd")
    picked = dim.join(F.broadcast(sides), dim.birthdate == sides.bd, "inner")
    return picked.orderBy("side", *map(_asc, CUSTOMER_ORDER)).select(
        "first_name", "last_name", "birthdate", year_diff(F.col("birthdate"), F.lit(as_of)).alias("age")
    )


def customer_date_range(star: Star) -> DataFrame:
    """First and last customer creation date and the month boundaries between."""
    agg = star.customer_rows.agg(F.min("create_date").alias("first_create_date"), F.max("create_date").alias("last_create_date"))
    return agg.withColumn("range_months_create_date", month_diff("first_create_date", "last_create_date"))


def order_date_range(star: Star) -> DataFrame:
    """First and last order date and the year boundaries between."""
    agg = star.order_dates.agg(F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))
    return agg.withColumn("range_years_order", year_diff("first_order", "last_order"))


def key_metrics(star: Star) -> DataFrame:
    """Seven headline numbers of the star, as (measure_name, measure_value) rows.

    Each distinct count reads its own column of the fact.  Together in one
    aggregate they would copy every line three times.
    """
    fact = star.fact_sales.agg(F.sum("sales_amount").cast("long").alias("Total Sales"), F.sum("quantity").cast("long").alias("Total Units Sold"))
    distinct = [star.fact_sales.select(c).distinct().agg(F.count(c).alias(name)) for c, name in (
        ("order_number", "Total Orders"), ("product_key", "Total Products Sold"), ("customer_key", "Total Purchasing Customers"))]
    cost = star.dim_products.agg(
        F.expr("sum(cost) div nullif(count(cost), 0)").cast("long").alias("Average Product Cost")
    )
    customers = star.dim_customers.agg(F.count("customer_key").cast("long").alias("Total Customers"))
    names = [
        "Total Sales", "Total Units Sold", "Average Product Cost", "Total Orders",
        "Total Products Sold", "Total Customers", "Total Purchasing Customers",
    ]

    unioned = reduce(DataFrame.unionByName, [df.unpivot([], df.columns, "measure_name", "measure_value") for df in (fact, *distinct, cost, customers)])
    position = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("measure_name"))
    return unioned.orderBy(position).select("measure_name", "measure_value")


def customers_by_country(star: Star) -> DataFrame:
    """Customers per country, largest first."""
    return (star.customer_rows.groupBy("country").agg(F.count("*").alias("total_customers"))
            .orderBy(_desc("total_customers"), _asc("country")))


def customers_by_gender(star: Star) -> DataFrame:
    """Customers per gender, largest first."""
    return (star.customer_rows.groupBy("gender").agg(F.count("*").alias("total_customers"))
            .orderBy(_desc("total_customers"), _asc("gender")))


def products_by_category(star: Star) -> DataFrame:
    """Current products per category, largest first."""
    return (star.product_rows.groupBy("category").agg(F.count("*").alias("total_products"))
            .orderBy(_desc("total_products"), _asc("category")))


def avg_cost_by_category(star: Star) -> DataFrame:
    """Average product cost per category, truncated toward zero; zero costs count."""
    return (star.product_rows.groupBy("category")
            .agg(F.expr("sum(cost) div nullif(count(cost), 0)").cast("long").alias("avg_cost"))
            .orderBy(_desc("avg_cost"), _asc("category")))


def sales_by_category(star: Star) -> DataFrame:
    """Total sales per product category, orphan lines as the NULL category."""
    by_key = _fact_by_key(star, "product_key", {"total_sales": F.sum("sales_amount")})
    named = _with_attributes(by_key, star.dim_products, "product_key", ["category"])
    return (named.groupBy("category").agg(F.sum("total_sales").alias("total_sales"))
            .orderBy(_desc("total_sales"), _asc("category")))


def sales_by_customer(star: Star) -> DataFrame:
    """Total sales per customer, largest first."""
    return _customer_totals(star, "total_sales", F.sum("sales_amount")).orderBy(_desc("total_sales"), _asc("customer_key"))


def units_by_country(star: Star) -> DataFrame:
    """Units sold per customer country, largest first."""
    by_key = _fact_by_key(star, "customer_key", {"units": F.sum("quantity")})
    named = _with_attributes(by_key, star.dim_customers, "customer_key", ["country"])
    return (named.groupBy("country").agg(F.sum("units").alias("total_units_sold"))
            .orderBy(_desc("total_units_sold"), _asc("country")))


def top_products(star: Star, n: int = 5) -> DataFrame:
    """The ``n`` product names with the highest total sales (a distributed top-k)."""
    return _sales_by_product_name(star).orderBy(_desc("total_sales"), _asc("product_name")).limit(n)


def ranked_products(star: Star, n: int = 5) -> DataFrame:
    """Product names whose sales rank is at most ``n``; ties share a rank.

    The rank of a total is one plus the number of groups with a strictly
    greater total, so only the ``n`` largest distinct totals can qualify.
    Those few totals (with their group counts) are ranked in a tiny window and
    broadcast back, instead of ranking every group in one task.
    """
    groups = _sales_by_product_name(star)
    tops = groups.groupBy("total_sales").agg(F.count(F.lit(1)).alias("__groups")).orderBy(_desc("total_sales")).limit(n)
    w = Window.orderBy(_desc("total_sales")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (tops.withColumn("ranking_products", F.coalesce(F.sum("__groups").over(w), F.lit(0)) + 1)
             .where(F.col("ranking_products") <= n)
             .select(F.col("total_sales").alias("__total"), F.col("ranking_products").cast("long").alias("ranking_products")))
    ranked = groups.join(F.broadcast(ranks), groups.total_sales.eqNullSafe(ranks["__total"]), "inner")
    return ranked.select("product_name", "total_sales", "ranking_products").orderBy("ranking_products", _asc("product_name"))


def bottom_products(star: Star, n: int = 5) -> DataFrame:
    """The ``n`` product names with the lowest total sales among products sold."""
    return _sales_by_product_name(star).orderBy(_asc("total_sales"), _asc("product_name")).limit(n)


def top_customers(star: Star, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest total sales."""
    return _customer_totals(star, "total_sales", F.sum("sales_amount")).orderBy(_desc("total_sales"), _asc("customer_key")).limit(n)


def least_active_customers(star: Star, n: int = 3) -> DataFrame:
    """The ``n`` purchasing customers with the fewest distinct orders."""
    return (_customer_totals(star, "total_orders", F.count_distinct("order_number").cast("long"))
            .orderBy(F.col("total_orders").asc_nulls_first(), _asc("customer_key")).limit(n))
