"""Runnable jobs: each takes a SparkSession and the folder of raw tables.

The raw tables are stored as ``<source_dir>/<table>.parquet``.  Every job
rebuilds what it needs from them (silver, then the star), so its work grows
with the tables.  ``AS_OF`` is the snapshot date the reports and age rules
measure against; pass another date to the plan functions for other snapshots.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from strata.plans import demand, dependencies, explore, lines, links, loads, monthly, quality, reports, trends
from strata.plans.silver import (
    build_silver,
    silver_categories as _silver_categories,
    silver_customers as _silver_customers,
    silver_demographics as _silver_demographics,
    silver_locations as _silver_locations,
    silver_products as _silver_products,
    silver_sales as _silver_sales,
)
from strata.plans.star import LazyStar, build_star
from strata.schemas import CATEGORIES, CUSTOMERS, DEMOGRAPHICS, GOLD, LOCATIONS, PRODUCTS, SALES, SILVER
from strata.session import run_dir
from strata.sources.raw import LazyTables, raw_table, read_raw_tables
from strata.sources.warehouse import Warehouse

# Snapshot date of the extracts: "today" for every age and recency rule.
AS_OF = date(2025, 7, 1)
# First month without orders in the extracts: the one to plan.
PLANNED_MONTH = date(2025, 4, 1)
# Session settings: storage folder of the warehouse that jobs write to, and the prefix of its databases.
WAREHOUSE_DIR = "spark.strata.warehouse.dir"
WAREHOUSE_NAMESPACE = "spark.strata.warehouse.namespace"


def silver_tables(spark: SparkSession, source_dir: str, as_of: date = AS_OF) -> LazyTables:
    """The six silver tables computed from the raw tables."""
    return build_silver(read_raw_tables(spark, source_dir), as_of)


def star_schema(spark: SparkSession, source_dir: str, as_of: date = AS_OF) -> LazyStar:
    """The gold star computed from the raw tables."""
    return build_star(silver_tables(spark, source_dir, as_of))


# Silver tables.  Each job replaces its table in the warehouse and returns the stored rows.

def _stored(spark: SparkSession, table: str, rows: DataFrame, layer: str = SILVER) -> DataFrame:
    warehouse = open_warehouse(spark)
    warehouse.full_refresh(layer, table, rows)
    return warehouse.table(layer, table)


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM customers cleaned: one row per id, newest version, names and codes decoded."""
    return _stored(spark, CUSTOMERS, _silver_customers(raw_table(spark, source_dir, CUSTOMERS)))


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions cleaned: key split into category and number, cost defaulted, end dates rebuilt."""
    return _stored(spark, PRODUCTS, _silver_products(raw_table(spark, source_dir, PRODUCTS)))


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines cleaned: integer dates parsed, sales and price repaired; no line dropped."""
    return _stored(spark, SALES, _silver_sales(raw_table(spark, source_dir, SALES)))


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP demographics cleaned: customer number conformed, future births nulled, gender normalized."""
    return _stored(spark, DEMOGRAPHICS, _silver_demographics(raw_table(spark, source_dir, DEMOGRAPHICS), AS_OF))


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP locations cleaned: hyphens removed from the customer number, country aliases resolved."""
    return _stored(spark, LOCATIONS, _silver_locations(raw_table(spark, source_dir, LOCATIONS)))


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP categories cleaned: id written with hyphens, text trimmed."""
    return _stored(spark, CATEGORIES, _silver_categories(raw_table(spark, source_dir, CATEGORIES)))


# Star schema.  Each job also publishes its result as a view of that name.

def _published(name: str, rows: DataFrame) -> DataFrame:
    rows.createOrReplaceTempView(name)
    return rows


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with its gap-free surrogate key."""
    return _published("dim_customers", star_schema(spark, source_dir).dim_customers)


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension (current versions) with its gap-free surrogate key."""
    return _published("dim_products", star_schema(spark, source_dir).dim_products)


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact with customer and product surrogate keys; publishes both dimensions of the same build, too."""
    star = star_schema(spark, source_dir)
    _published("dim_customers", star.dim_customers)
    _published("dim_products", star.dim_products)
    return _published("fact_sales", star.fact_sales)


# Exploration.

def distinct_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which customer countries occur."""
    return explore.distinct_countries(star_schema(spark, source_dir))


def distinct_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which product categories occur."""
    return explore.distinct_categories(star_schema(spark, source_dir))


def product_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category, subcategory and product name combinations, sorted."""
    return explore.product_hierarchy(star_schema(spark, source_dir))


def oldest_youngest_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers on the earliest and on the latest birth date, with their age."""
    return explore.oldest_youngest_customers(star_schema(spark, source_dir), AS_OF)


def customer_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Span of customer creation dates in months."""
    return explore.customer_date_range(star_schema(spark, source_dir))


def order_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Span of order dates in years."""
    return explore.order_date_range(star_schema(spark, source_dir))


def key_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven headline numbers of the business."""
    return explore.key_metrics(star_schema(spark, source_dir))


def customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per country, largest first."""
    return explore.customers_by_country(star_schema(spark, source_dir))


def customers_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per gender, largest first."""
    return explore.customers_by_gender(star_schema(spark, source_dir))


def products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current products per category, largest first."""
    return explore.products_by_category(star_schema(spark, source_dir))


def avg_cost_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average product cost per category, largest first."""
    return explore.avg_cost_by_category(star_schema(spark, source_dir))


def sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per category, largest first."""
    return explore.sales_by_category(star_schema(spark, source_dir))


def sales_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per customer, largest first."""
    return explore.sales_by_customer(star_schema(spark, source_dir))


def units_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold per customer country, largest first."""
    return explore.units_by_country(star_schema(spark, source_dir))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best-selling product names."""
    return explore.top_products(star_schema(spark, source_dir))


def ranked_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product names ranked by revenue, ranks one to five, ties shared."""
    return explore.ranked_products(star_schema(spark, source_dir))


def bottom_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five worst-selling product names among those sold."""
    return explore.bottom_products(star_schema(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customers with the most revenue."""
    return explore.top_customers(star_schema(spark, source_dir))


def least_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three buying customers with the fewest orders."""
    return explore.least_active_customers(star_schema(spark, source_dir))


# Reports.

def report_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer KPI report: orders, revenue, recency, lifespan, age band and spending segment."""
    return _published("report_customers", reports.report_customers(star_schema(spark, source_dir), AS_OF))


def report_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product KPI report: orders, revenue, customers, recency, lifespan and performance tier."""
    return _published("report_products", reports.report_products(star_schema(spark, source_dir), AS_OF))


# Data quality of the raw extracts.

def preview_with_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """First customer rows with the table's total row count."""
    return quality.preview_with_total(read_raw_tables(spark, source_dir))


def conditional_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of order lines and demographics under simple conditions."""
    return quality.conditional_counts(read_raw_tables(spark, source_dir))


def completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of non-null values per column of every extract."""
    return quality.completeness(read_raw_tables(spark, source_dir))


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values on more than one row, in the extracts and the dimensions."""
    return quality.duplicate_keys(read_raw_tables(spark, source_dir), star_schema(spark, source_dir))


def key_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-null and distinct counts of join keys."""
    return quality.key_cardinality(read_raw_tables(spark, source_dir))


def row_uniqueness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total and distinct rows per extract."""
    return quality.row_uniqueness(read_raw_tables(spark, source_dir))


def sequence_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids missing from the expected sequence."""
    return quality.sequence_gaps(read_raw_tables(spark, source_dir))


def formatted_key_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected customer numbers that no customer carries."""
    return quality.formatted_key_gaps(read_raw_tables(spark, source_dir))


def pattern_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose names contain a digit."""
    return quality.pattern_violations(read_raw_tables(spark, source_dir))


def untrimmed_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names with leading or trailing spaces."""
    return quality.untrimmed_values(read_raw_tables(spark, source_dir))


def domain_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Marital status and gender codes outside their allowed sets."""
    return quality.domain_violations(read_raw_tables(spark, source_dir))


def prefix_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order and customer numbers without an allowed prefix."""
    return quality.prefix_violations(read_raw_tables(spark, source_dir))


def null_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows without an id."""
    return quality.null_rows(read_raw_tables(spark, source_dir))


def range_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with a non-positive amount, quantity or price."""
    return quality.range_violations(read_raw_tables(spark, source_dir))


def date_validity_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parseable integer dates per order-line date column."""
    return quality.date_validity_counts(read_raw_tables(spark, source_dir))


def unparseable_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with a date that cannot be read."""
    return quality.unparseable_dates(read_raw_tables(spark, source_dir))


def chronology_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose order, ship and due dates are out of order."""
    return quality.chronology_violations(read_raw_tables(spark, source_dir))


def version_chronology_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions that end before they start."""
    return quality.version_chronology_violations(read_raw_tables(spark, source_dir))


def mismatch_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose sales disagree with quantity times price, or with price."""
    return quality.mismatch_rows(read_raw_tables(spark, source_dir))


def numeric_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Min, mean, median, standard deviation and max of cost and quantity."""
    return quality.numeric_profile(read_raw_tables(spark, source_dir))


def approx_numeric_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same profile of cost, sales and price with a sketch-based median."""
    return quality.approx_numeric_profile(read_raw_tables(spark, source_dir))


def extreme_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lowest and highest dates of three date columns, to expose outliers."""
    return quality.extreme_values(read_raw_tables(spark, source_dir))


def value_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts per value of the coded columns."""
    return quality.value_frequencies(read_raw_tables(spark, source_dir))


def grouped_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product-name counts within each product line."""
    return quality.grouped_frequencies(read_raw_tables(spark, source_dir))


def key_format_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key counts by shape, with an example each."""
    return quality.key_format_profile(read_raw_tables(spark, source_dir))


def quality_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every check of every extract as rows checked and violations."""
    return quality.quality_scorecard(read_raw_tables(spark, source_dir), AS_OF)


def silver_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every check before and after the silver load, to show which defects it repairs."""
    raw, warehouse = read_raw_tables(spark, source_dir), open_warehouse(spark)
    loads.load_silver(raw, warehouse, AS_OF)
    return quality.silver_scorecard(raw, loads.warehouse_layer(warehouse, SILVER), AS_OF)


# Data quality of the star.

def join_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business keys that multiply in the dimension lookups."""
    return quality.join_fanout(silver_tables(spark, source_dir))


def source_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """How CRM and ERP genders combine into the resolved gender."""
    return quality.source_agreement(silver_tables(spark, source_dir))


def orphan_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows missing a customer or a product."""
    return quality.orphan_facts(star_schema(spark, source_dir))


def gold_integrity_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Star-schema checks as violation counts."""
    return quality.gold_integrity_checks(star_schema(spark, source_dir))


# Warehouse loads.

def open_warehouse(spark: SparkSession) -> Warehouse:
    """The warehouse that the session's settings name, or a new one in the shared scratch folder.

    In a catalog that outlives the session, a scratch warehouse has databases
    of its own, so it never takes the place of existing layers.
    """
    root = spark.conf.get(WAREHOUSE_DIR, None)
    if root:
        return Warehouse(spark, root, namespace=spark.conf.get(WAREHOUSE_NAMESPACE, ""))
    lasting = spark.conf.get("spark.sql.catalogImplementation", "in-memory") != "in-memory"
    return Warehouse(spark, run_dir(spark, "warehouse"), namespace="scratch_" if lasting else "")


def load_bronze(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Bronze load of the CSV extracts below ``extract_dir``; returns the audit rows."""
    return loads.load_bronze(spark, extract_dir, open_warehouse(spark))


def refresh_warehouse(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Bronze, silver and gold from the CSV extracts below ``extract_dir``; returns table row counts."""
    return loads.refresh_warehouse(spark, extract_dir, open_warehouse(spark), AS_OF)


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver load with the raw tables as the bronze layer; returns the audit rows."""
    return loads.load_silver(read_raw_tables(spark, source_dir), open_warehouse(spark), AS_OF)


def publish_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver load from the raw tables, then the gold publish; returns object row counts."""
    warehouse = open_warehouse(spark)
    loads.load_silver(read_raw_tables(spark, source_dir), warehouse, AS_OF)
    return loads.publish_gold(warehouse, AS_OF)


# Trends and shares.

def sales_trend_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, buying customers and units per month."""
    return trends.sales_trend_by_month(star_schema(spark, source_dir))


def category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's share of revenue."""
    return trends.category_share(star_schema(spark, source_dir))


def customer_segments_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per spending segment."""
    return trends.customer_segments_summary(star_schema(spark, source_dir), AS_OF)


def yearly_product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's yearly revenue against its average year and previous year."""
    return trends.yearly_product_performance(star_schema(spark, source_dir))


def cumulative_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue with running totals and moving average price per year."""
    return trends.cumulative_sales(star_schema(spark, source_dir))


def customer_lifetime_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales in each later month of the customers who first ordered in one month."""
    return trends.customer_lifetime_by_cohort(star_schema(spark, source_dir))


def product_cost_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current products per cost band."""
    return trends.product_cost_bands(star_schema(spark, source_dir))


def agg_sales_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by month, country and category with all subtotals, published as a gold table for dashboards."""
    return _stored(spark, "agg_sales_monthly", monthly.agg_sales_monthly(star_schema(spark, source_dir)), GOLD)


def customer_segment_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers moved between the spending segments in each month."""
    return monthly.customer_segment_moves(star_schema(spark, source_dir))


def forecast_product_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units of each product forecast for the month after the extracts end, and for the twelve months before."""
    silver = silver_tables(spark, source_dir)
    return demand.forecast_product_demand(silver.sales, silver.products, date(2024, 4, 1), PLANNED_MONTH)


# Order lines and what links the tables.

def margin_by_product_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Margin of every product version, at the cost in force on each order date."""
    silver = silver_tables(spark, source_dir)
    return lines.margin_by_product_version(silver.sales, silver.products)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products and how many orders contain both, for cross-selling."""
    silver = silver_tables(spark, source_dir)
    return lines.products_bought_together(silver.sales, silver.products)


def sales_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the sales total of the extract becomes that of the product report."""
    silver = silver_tables(spark, source_dir)
    star = build_star(silver)
    return lines.sales_reconciliation(raw_table(spark, source_dir, SALES), silver.sales, star, reports.report_products(star, AS_OF))


def lines_in_transit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines ordered, shipped and open on every day."""
    return lines.lines_in_transit(silver_tables(spark, source_dir).sales)


def linked_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of different tables that hold the same values."""
    tables = silver_tables(spark, source_dir).by_name()
    return links.linked_columns({name: df.drop("dwh_create_date") for name, df in tables.items()})


def unlinked_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP customer numbers without a CRM customer, and whom they may belong to."""
    silver = silver_tables(spark, source_dir)
    return links.unlinked_customers(silver.customers, silver.demographics, silver.locations)


def column_dependencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which columns of each raw table determine others, and how many rows break the rule."""
    return dependencies.column_dependencies(read_raw_tables(spark, source_dir).by_name())
