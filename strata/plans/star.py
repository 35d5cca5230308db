"""Gold star schema: customer and product dimensions and the sales fact.

Dimension keys are gap-free surrogate keys in a fixed business order, so the
dimensions and the fact must be rebuilt together: one new low id shifts every
later key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import lookup_join, surrogate_join
from strata.operators.keys import assign_surrogate_keys, current_versions, resolve_by_priority
from strata.sources.raw import LazyTables, RawTables


# Order in which customers are numbered; the last five only make it total.
CUSTOMER_ORDER = ("customer_id", "birthdate", "gender", "country", "customer_number", "first_name", "last_name", "marital_status", "create_date")


@dataclass(frozen=True)
class Star:
    """The three gold tables every exploration query and report reads."""

    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame

    @property
    def customer_rows(self) -> DataFrame:
        """Customers for queries that need no key."""
        return self.dim_customers

    @property
    def product_rows(self) -> DataFrame:
        """Products for queries that need no key."""
        return self.dim_products

    @property
    def order_dates(self) -> DataFrame:
        """Order dates for queries that need no key."""
        return self.fact_sales.select("order_date")


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """CRM customers with ERP birth date, gender and country: the customer dimension before it is numbered.

    Each ERP table is broadcast when it provably fits the broadcast budget;
    otherwise the joins shuffle on the customer number (the second join then
    reuses the first one's partitioning).  Repeated ERP numbers multiply rows,
    as in the sources; an unmatched customer keeps NULLs.  CRM gender wins
    unless it is 'n/a'.
    """
    c = customers.select("cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date")
    d = demographics.select(F.col("cid").alias("demo_cid"), "bdate", "gen")
    loc = locations.select(F.col("cid").alias("loc_cid"), "cntry")
    joined = lookup_join(lookup_join(c, d, "cst_key", "demo_cid", "left", key_source=c), loc, "cst_key", "loc_cid", "left", key_source=c)
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        resolve_by_priority([F.col("cst_gndr"), F.col("gen")]).alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension: the customer rows, numbered by customer id, birth date, gender and country."""
    order = [F.col(c).asc_nulls_first() for c in CUSTOMER_ORDER]
    return assign_surrogate_keys(customer_rows(customers, demographics, locations), order, "customer_key")


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with their category: the product dimension before it is numbered.

    The category lookup is small and fixed in size, so it is broadcast once its
    size is checked.
    """
    current = current_versions(products, "prd_end_dt")
    cats = categories.select(F.col("id").alias("category_id"), "cat", "subcat", "maintenance")
    joined = lookup_join(current, cats, "prd_cat_id", "category_id", "left")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("prd_cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension: the product rows, numbered by start date, then product id."""
    order = [F.col(c).asc_nulls_first() for c in ("start_date", "product_id")]
    ties = [F.col(c).asc_nulls_first() for c in ("category", "subcategory", "maintenance")]
    return assign_surrogate_keys(product_rows(products, categories), order + ties, "product_key")


def fact_sales(sales: DataFrame, customers: DataFrame, products: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Sales fact: order lines with business keys swapped for surrogate keys.

    ``keep`` names further columns of ``sales`` to carry along.

    Only the two key columns of each dimension take part in the joins.  Lines
    whose product or customer is unknown stay, with a NULL key; every line
    gets the current product version, whatever its date.
    """
    prod_keys = products.select(F.col("product_number").alias("fk_product_number"), "product_key")
    cust_keys = customers.select(F.col("customer_id").alias("fk_customer_id"), "customer_key")
    lines = sales.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
        "sls_sales", "sls_quantity", "sls_price", *keep,
    )
    with_product = surrogate_join(lines, prod_keys, "sls_prd_key", "fk_product_number", "product_key", key_source=lines)
    with_both = surrogate_join(with_product, cust_keys, "sls_cust_id", "fk_customer_id", "customer_key", key_source=lines)
    return with_both.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("product_key"),
        F.col("customer_key"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *keep,
    )


class LazyStar:
    """The star built from silver on first use, one table at a time.

    Each dimension is built (and its keys assigned) at most once; the fact
    uses those same dimension DataFrames, so its keys match them.  A query
    that reads only one dimension never builds the other, and one that needs
    no keys never sorts and numbers a dimension.
    """

    def __init__(self, silver: RawTables | LazyTables):
        self._silver = silver

    @cached_property
    def customer_rows(self) -> DataFrame:
        s = self._silver
        return customer_rows(s.customers, s.demographics, s.locations)

    @cached_property
    def product_rows(self) -> DataFrame:
        return product_rows(self._silver.products, self._silver.categories)

    @cached_property
    def order_dates(self) -> DataFrame:
        return self._silver.sales.select(F.col("sls_order_dt").alias("order_date"))

    @cached_property
    def dim_customers(self) -> DataFrame:
        s = self._silver
        return dim_customers(s.customers, s.demographics, s.locations)

    @cached_property
    def dim_products(self) -> DataFrame:
        return dim_products(self._silver.products, self._silver.categories)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return fact_sales(self._silver.sales, self.dim_customers, self.dim_products)


def build_star(silver: RawTables | LazyTables) -> LazyStar:
    """Both dimensions and the fact from the silver tables, built on first use."""
    return LazyStar(silver)
