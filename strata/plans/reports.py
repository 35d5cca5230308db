"""Customer and product KPI reports over the star.

Both reports aggregate the dated fact lines by surrogate key first and only
then attach the dimension attributes: the fact is never joined to a
dimension whole, and a hot key (or the NULL key of orphan lines) is reduced by
partial aggregation on every map task before anything shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import month_diff, ratio_1dp, year_diff
from strata.plans.star import Star

# Age bands: (exclusive upper bound, label), checked in order; older is the last label.
AGE_BANDS: tuple[tuple[int, str], ...] = ((20, "Under 20"), (30, "20-29"), (40, "30-39"), (50, "40-49"))
OLDEST_BAND = "50 or above"
# Product tiers: (exclusive upper bound of total sales, label); higher is the last label.
PERFORMANCE_CUTS: tuple[tuple[int, str], ...] = ((20000, "Low"), (50000, "Mid"))
TOP_TIER = "High"


def activity_rollup(lines: DataFrame, key: str, counterpart: str, averages: dict[str, Column] | None = None) -> DataFrame:
    """Per entity: distinct orders, sales, quantity, distinct counterparts,
    last order date and the month boundaries from first to last order.

    ``averages`` adds means over the entity's lines.  Several distinct counts in
    one aggregate would copy every line once for each of them, with room for all
    measures.  Here orders and counterparts are counted apart, in rows of two
    columns, and all three parts meet at entity grain.
    """
    totals = lines.groupBy(key).agg(
        F.sum("sales_amount").cast("long").alias("total_sales"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.max("order_date").alias("last_order_date"),
        month_diff(F.min("order_date"), F.max("order_date")).alias("month_lifespan"),
        *[F.avg(m).alias(name) for name, m in (averages or {}).items()])
    for column, name in (("order_number", "total_orders"), (counterpart, f"__distinct_{counterpart}")):
        met = lines.select(F.col(key).alias("__key"), column).distinct().groupBy("__key").agg(F.count(column).alias(name))
        totals = totals.join(met, F.col(key).eqNullSafe(F.col("__key"))).drop("__key")
    return totals


def activity_kpis(rollup: DataFrame, as_of: date, per_order: str, per_month: str) -> DataFrame:
    """Recency in months, sales per order and sales per month of lifespan.

    A zero lifespan gives the total sales as the monthly figure.
    """
    return rollup.withColumns({
        "month_recency": month_diff(F.col("last_order_date"), F.lit(as_of)),
        per_order: ratio_1dp("total_sales", "total_orders"),
        per_month: F.when(F.col("month_lifespan") == 0, F.col("total_sales").cast("double"))
        .otherwise(ratio_1dp("total_sales", "month_lifespan")),
    })


def age_groups(birthdate: Column, as_of: date, bands: Sequence[tuple[int, str]] = AGE_BANDS, oldest: str = OLDEST_BAND) -> tuple[Column, Column]:
    """Age as a difference of years, and its band; a NULL birth date gives 'n/a'."""
    age = year_diff(birthdate, F.lit(as_of))
    band = F.when(age.isNull(), F.lit("n/a"))
    for bound, label in bands:
        band = band.when(age < bound, F.lit(label))
    return age, band.otherwise(F.lit(oldest))


def spending_segment(lifespan: Column, sales: Column, months: int = 12, spend: int = 5000) -> Column:
    """'New' under ``months`` of lifespan (or none), else 'Regular' up to ``spend``, else 'VIP'.

    NULL sales with a long lifespan fall through to 'VIP'.
    """
    return F.when(F.coalesce(lifespan, F.lit(0)) < months, "New").when(sales <= spend, "Regular").otherwise("VIP")


def performance_tier(sales: Column, cuts: Sequence[tuple[int, str]] = PERFORMANCE_CUTS, top: str = TOP_TIER) -> Column:
    """Tier by total sales; NULL sales falls through to the top tier."""
    tier = None
    for bound, label in cuts:
        tier = F.when(sales < bound, label) if tier is None else tier.when(sales < bound, label)
    return tier.otherwise(top) if tier is not None else F.lit(top)


def report_customers(star: Star, as_of: date) -> DataFrame:
    """One row per customer with dated sales; orphan lines form the NULL-key row."""
    dated = star.fact_sales.where(F.col("order_date").isNotNull())
    rollup = activity_rollup(dated, "customer_key", "product_key").withColumnRenamed("__distinct_product_key", "total_products")
    kpis = activity_kpis(rollup, as_of, "avg_order_value", "avg_monthly_spend")
    people = star.dim_customers.select(F.col("customer_key").alias("__key"), "first_name", "last_name", "birthdate")
    joined = kpis.join(people, kpis.customer_key == people["__key"], "left")
    age, band = age_groups(F.col("birthdate"), as_of)
    name = F.concat(F.coalesce(F.col("first_name"), F.lit("")), F.lit(" "), F.coalesce(F.col("last_name"), F.lit("")))
    return joined.select(
        "customer_key",
        name.alias("customer_name"),
        age.alias("age"),
        band.alias("age_group"),
        "month_lifespan",
        "total_sales",
        spending_segment(F.col("month_lifespan"), F.col("total_sales")).alias("segment_spending"),
        "total_orders",
        "total_quantity",
        "total_products",
        "last_order_date",
        "month_recency",
        "avg_order_value",
        "avg_monthly_spend",
    )


def report_products(star: Star, as_of: date) -> DataFrame:
    """One row per current product with positive cost and dated sales."""
    dated = star.fact_sales.where(F.col("order_date").isNotNull() & F.col("product_key").isNotNull())
    # Mean of the per-line ratios, skipping lines without sales or with no quantity.
    per_unit = F.try_divide(F.col("sales_amount").cast("double"), F.nullif(F.col("quantity"), F.lit(0)))
    rollup = (activity_rollup(dated, "product_key", "customer_key", {"avg_sale_per_unit": per_unit})
              .withColumnRenamed("__distinct_customer_key", "total_customers"))
    kpis = activity_kpis(rollup, as_of, "avg_order_revenue", "avg_monthly_revenue")
    products = (star.dim_products.where(F.col("cost") > 0)
                .select(F.col("product_key").alias("__key"), "product_name", "category", "subcategory", "cost"))
    joined = kpis.join(products, kpis.product_key == products["__key"], "inner")
    return joined.select(
        "product_key",
        "product_name",
        "category",
        "subcategory",
        "cost",
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_customers",
        "month_lifespan",
        "last_order_date",
        performance_tier(F.col("total_sales")).alias("product_performance"),
        "month_recency",
        "avg_order_revenue",
        F.round("avg_sale_per_unit", 1).alias("avg_sale_per_unit"),
        "avg_monthly_revenue",
    )
