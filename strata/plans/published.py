"""Questions to the star as it was published: found by name, never built anew."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans import explore
from strata.plans.descriptions import GOLD_DESCRIPTIONS
from strata.plans.loads import gold_star
from strata.schemas import GOLD
from strata.sources.warehouse import Warehouse

# Exploration queries, with the columns that hold their groups and their numbers.
QUESTIONS = (
    (explore.key_metrics, "measure_name", "measure_value"),
    (explore.customers_by_country, "country", "total_customers"),
    (explore.customers_by_gender, "gender", "total_customers"),
    (explore.products_by_category, "category", "total_products"),
    (explore.avg_cost_by_category, "category", "avg_cost"),
    (explore.sales_by_category, "category", "total_sales"),
    (explore.sales_by_customer, "customer_key", "total_sales"),
    (explore.units_by_country, "country", "total_units_sold"),
)


def explore_published(warehouse: Warehouse) -> DataFrame:
    """Headline numbers and group totals of the published star, in one table.

    One row per result row of each question: ``query_name``, ``label`` (the
    measure or group, NULL for the group of lines without one) and ``value``.
    """
    star = gold_star(warehouse)
    answers = [ask(star).select(F.lit(ask.__name__).alias("query_name"), F.col(label).cast("string").alias("label"),
                                F.col(value).cast("bigint").alias("value")) for ask, label, value in QUESTIONS]
    return reduce(DataFrame.unionByName, answers)


def describe_published(warehouse: Warehouse) -> DataFrame:
    """Position, type and description of every column of the published star, as stored in the catalog."""
    rows = []
    for table in GOLD_DESCRIPTIONS:
        name = f"{warehouse.database(GOLD)}.{table}"
        text = warehouse.spark.catalog.getTable(name).description
        rows += [(table, c.name, i, c.dataType, text, c.description) for i, c in enumerate(warehouse.spark.catalog.listColumns(name), 1)]
    return warehouse.spark.createDataFrame(
        rows, "table_name string, column_name string, ordinal_position int, data_type string, table_description string, column_description string")
