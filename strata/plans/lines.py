"""Questions that start from the cleaned order lines: margins, baskets, backlogs, and where sales go missing.

The lines are reduced to what a question counts (a product's day, an order's
products, a day) before anything is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.plans.star import Star


def margin_by_product_version(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, cost and margin of every product version, at the cost in force on each order date.

    If several versions cover a date, the one that starts last counts, then the
    one with the greatest id.  Lines without a version (unknown product, no
    date, or before the first version) form a row of their own.  A cost of 0
    stands for unknown, so there is no total cost and no margin.
    """
    daily = sales.groupBy("sls_prd_key", "sls_order_dt").agg(
        F.count(F.lit(1)).alias("order_lines"), F.sum("sls_quantity").alias("total_quantity"), F.sum("sls_sales").alias("total_sales"))
    version = F.struct(F.col("prd_start_dt").alias("start_date"), F.col("prd_id").alias("product_id"), F.col("prd_key").alias("product_number"),
                       F.col("prd_end_dt").alias("end_date"), F.col("prd_cost").alias("cost"))
    in_force = ((F.col("sls_prd_key") == F.col("prd_key")) & (F.col("prd_start_dt") <= F.col("sls_order_dt"))
                & (F.col("prd_end_dt").isNull() | (F.col("sls_order_dt") <= F.col("prd_end_dt"))))
    measures = ("order_lines", "total_quantity", "total_sales")
    dated = (daily.join(products.select("prd_key", version.alias("version"), "prd_start_dt", "prd_end_dt"), in_force, "left")
             .groupBy("sls_prd_key", "sls_order_dt").agg(F.max("version").alias("version"), *[F.first(m).alias(m) for m in measures]))
    totals = dated.groupBy("version").agg(*[F.sum(m).cast("long").alias(m) for m in measures])
    total_cost = F.col("total_quantity") * F.nullif(F.col("version.cost"), F.lit(0))
    return (totals.select("version.product_id", "version.product_number", "version.start_date", "version.end_date", "version.cost",
                          *measures, total_cost.alias("total_cost"))
            .withColumn("margin", F.col("total_sales") - F.col("total_cost")))


def products_bought_together(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Orders that contain both of two products, and how far that exceeds chance (``lift`` above 1).

    A product counts once per order, and only if the product table knows it.
    Pairs are formed within an order and counted before they are shuffled, so
    a product in very many orders is no burden for any one task.
    """
    known = products.select(F.col("prd_key").alias("product")).distinct()
    baskets = (sales.select(F.col("sls_ord_num").alias("order_number"), F.col("sls_prd_key").alias("product")).distinct()
               .join(known, "product", "left_semi"))
    orders = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    n = baskets.agg(F.count_distinct("order_number")).scalar()
    one = baskets.select("order_number", F.col("product").alias("product_number_1"))
    other = baskets.select("order_number", F.col("product").alias("product_number_2"))
    pairs = (one.join(other, "order_number").where("product_number_1 < product_number_2")
             .groupBy("product_number_1", "product_number_2").agg(F.count(F.lit(1)).alias("orders_together")))
    return (pairs.join(orders.toDF("product_number_1", "orders_1"), "product_number_1")
            .join(orders.toDF("product_number_2", "orders_2"), "product_number_2")
            .select("product_number_1", "product_number_2", "orders_together", "orders_1", "orders_2",
                    (F.col("orders_together").cast("double") * n / (F.col("orders_1").cast("double") * F.col("orders_2"))).alias("lift")))


def sales_reconciliation(extract: DataFrame, sales: DataFrame, star: Star, report: DataFrame) -> DataFrame:
    """How the sales total of the extract becomes that of the product report, as order lines and amounts.

    Every table adds its total to one step and takes it from the next, so the
    steps before ``product_report`` add up to it.  Lines that the report leaves
    out belong to the first reason that holds: no order date, no current
    product, no known cost.
    """
    def entries(totals: DataFrame, *booked: tuple[str, Column, Column]) -> DataFrame:
        return totals.select(F.inline(F.array(*[
            F.struct(F.lit(step).alias("step"), n.cast("long").alias("order_lines"), amount.cast("double").alias("sales_amount"))
            for step, n, amount in booked])))

    n, amount, none = F.col("n"), F.coalesce("amount", F.lit(0)), F.lit(0)
    costs = star.dim_products.where("cost > 0").select(F.col("product_key").alias("costed_key"))
    by_product = (star.fact_sales.groupBy("product_key", F.col("order_date").isNull().alias("undated"))
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("sales_amount").alias("amount")))
    reason = (F.when(F.col("undated"), "no_order_date").when(F.col("product_key").isNull(), "no_product")
              .when(F.col("costed_key").isNull(), "no_cost"))
    lost = by_product.join(costs, F.col("product_key") == F.col("costed_key"), "left").withColumn("reason", reason)

    def of(cause: str | None, value: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("reason").eqNullSafe(F.lit(cause)), F.col(value))), none)

    causes = ("no_order_date", "no_product", "no_cost")
    fact = lost.agg(F.coalesce(F.sum("n"), none).alias("n"), F.sum("amount").alias("amount"), of(None, "n").alias("covered"),
                    *[of(c, v).alias(f"{c}_{v}") for c in causes for v in ("n", "amount")])
    booked = (
        entries(extract.agg(F.count(F.lit(1)).alias("n"), F.sum("sls_sales").alias("amount")), ("extract", n, amount), ("repair", -n, -amount))
        .unionByName(entries(sales.agg(F.count(F.lit(1)).alias("n"), F.sum("sls_sales").alias("amount")),
                             ("repair", n, amount), ("repeated_match", -n, -amount)))
        .unionByName(entries(fact, ("repeated_match", n, amount), ("product_report", F.col("covered"), none),
                             *[(c, -F.col(f"{c}_n"), -F.col(f"{c}_amount")) for c in causes]))
        .unionByName(entries(report.agg(F.sum("total_sales").alias("amount")), ("product_report", none, amount))))
    return booked.groupBy("step").agg(F.sum("order_lines").alias("order_lines"), F.sum("sales_amount").alias("sales_amount"))


def lines_in_transit(sales: DataFrame) -> DataFrame:
    """Order lines ordered and shipped on every day, and those still open at its end with their sales.

    A line is open from its order date to the day before its ship date.  Lines
    without both dates, or shipped before they were ordered, are left out.
    Running totals are formed within a year; what earlier years leave open is
    added from their totals, of which a calendar has few.
    """
    lines = sales.where("sls_order_dt <= sls_ship_dt")
    amount = F.coalesce("sls_sales", F.lit(0)).cast("long")
    moves = lines.select(F.inline(F.array(*[
        F.struct(F.col(day).alias("day"), F.lit(ordered).alias("ordered"), F.lit(1 - ordered).alias("shipped"), value.alias("sales"))
        for day, ordered, value in (("sls_order_dt", 1, amount), ("sls_ship_dt", 0, -amount))])))
    daily = moves.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("ordered", "shipped", "sales")])
    calendar = (lines.agg(F.min("sls_order_dt").alias("first"), F.max("sls_ship_dt").alias("last")).where("first IS NOT NULL")
                .select(F.explode(F.sequence("first", "last")).alias("day")))
    yearly = daily.groupBy(F.year("day").alias("past")).agg(F.sum(F.col("ordered") - F.col("shipped")).alias("past_lines"), F.sum("sales").alias("past_sales"))
    years = calendar.select(F.year("day").alias("year")).distinct()
    carried = (years.join(F.broadcast(yearly), F.col("past") < F.col("year"), "left").groupBy("year")
               .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("past_lines", "past_sales")]))
    so_far = Window.partitionBy("year").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    filled = calendar.join(daily, "day", "left").na.fill(0).withColumn("year", F.year("day")).join(F.broadcast(carried), "year")
    return filled.select(
        "day", F.col("ordered").alias("ordered_lines"), F.col("shipped").alias("shipped_lines"),
        (F.col("past_lines") + F.sum(F.col("ordered") - F.col("shipped")).over(so_far)).alias("open_lines"),
        (F.col("past_sales") + F.sum("sales").over(so_far)).alias("open_sales"))
