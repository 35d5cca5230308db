"""Forecast of each product's units, with forecasts of past months to judge it by."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Weights of the last months in a forecast, latest first.
WEIGHTS = (4, 3, 2, 1)


def forecast_product_demand(sales: DataFrame, products: DataFrame, first: date, planned: date, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Units of every product and month from ``first`` to ``planned``, sold and forecast.

    A forecast is the weighted mean of the months before it, so it rests on no
    later sale.  Each month's units are handed on to the months that they help to
    forecast.  Products that didn't sell have 0 units.  The planned month has no
    actual units yet.  Versions without a product number are left out.
    """
    month = F.trunc("sls_order_dt", "month")
    units = sales.groupBy(F.col("sls_prd_key").alias("product_number"), month.alias("sold")).agg(F.sum("sls_quantity").alias("units"))
    shares = [F.struct(F.lit(0).alias("ago"), F.lit(0).alias("weight")),
              *[F.struct(F.lit(i).alias("ago"), F.lit(w).alias("weight")) for i, w in enumerate(weights, 1)]]
    known = (units.select("product_number", "sold", "units", F.inline(F.array(*shares)))
             .groupBy("product_number", F.add_months("sold", F.col("ago")).alias("month"))
             .agg(F.sum(F.when(F.col("ago") == 0, F.col("units"))).alias("units"), F.sum(F.col("weight") * F.col("units")).alias("weighted")))
    every = (products.where("prd_key IS NOT NULL").select(F.col("prd_key").alias("product_number")).distinct()
             .withColumn("month", F.explode(F.sequence(F.lit(first), F.lit(planned), F.expr("INTERVAL 1 MONTH")))))
    forecast = F.greatest(F.coalesce(F.col("weighted") / sum(weights), F.lit(0.0)), F.lit(0.0))
    return every.join(known, ["product_number", "month"], "left").select(
        "product_number", "month", F.when(F.col("month") < F.lit(planned), F.coalesce("units", F.lit(0))).cast("long").alias("actual_units"),
        forecast.alias("forecast_units"))
