"""Silver layer: the six raw extracts cleaned, deduplicated and aligned.

Each builder takes its raw DataFrame and returns the cleaned table in its
silver schema, ending with the load timestamp.  Only customers and products
shuffle (one window each); the other four are single projections.
"""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.cleanse import (
    capitalize_names,
    conform_keys,
    conform_schema,
    decode_codes,
    derive_validity,
    drop_null_keys,
    fill_defaults,
    latest_per_key,
    null_future_dates,
    parse_int_dates,
    reconcile_amounts,
    split_composite_key,
    stamp_load_time,
    standardize_aliases,
    trim_text,
)
from strata.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SILVER_SCHEMAS,
)
from strata.sources.raw import LazyTables, RawTables

# Code lookups: label -> codes that mean it (codes compare trimmed, upper-cased).
MARITAL_STATUS = {"Single": ("S",), "Married": ("M",)}
CRM_GENDER = {"Female": ("F",), "Male": ("M",)}
ERP_GENDER = {"Female": ("F", "FEMALE"), "Male": ("M", "MALE")}
PRODUCT_LINE = {"Road": ("R",), "Other Sales": ("S",), "Mountain": ("M",), "Touring": ("T",)}
# Country aliases: label -> trimmed, upper-cased spellings that mean it.
COUNTRY_ALIASES = {"Germany": ("DE",), "United States": ("US", "USA")}


def _finish(df: DataFrame, table: str, loaded_at: datetime | None) -> DataFrame:
    stamped = stamp_load_time(df, loaded_at or datetime.now(UTC))
    return conform_schema(stamped, SILVER_SCHEMAS[table], text_width=None)


def silver_customers(raw: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Customers: one row per id, the newest version, names and codes cleaned.

    Rows without ``cst_id`` are dropped.  Per id the row with the latest
    ``cst_create_date`` wins (a NULL date loses); remaining ties go to the
    smallest raw values, so the choice is deterministic.
    """
    df = drop_null_keys(raw, ["cst_id"])
    tie_cols = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
    df = latest_per_key(
        df,
        ["cst_id"],
        [F.col("cst_create_date").desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in tie_cols]],
    )
    df = capitalize_names(df, ["cst_firstname", "cst_lastname"])
    df = decode_codes(df, "cst_marital_status", MARITAL_STATUS)
    df = decode_codes(df, "cst_gndr", CRM_GENDER)
    return _finish(df, CUSTOMERS, loaded_at)


def silver_products(raw: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Product versions: key split into category id and number, end dates rebuilt.

    The version window runs on the raw, full key before it is split, so two
    categories sharing a product number stay apart.
    """
    df = derive_validity(raw, ["prd_key"], "prd_start_dt", "prd_end_dt", ties=["prd_id"])
    df = split_composite_key(df, "prd_key", {"prd_cat_id": (1, 5), "prd_key": (7, None)})
    df = fill_defaults(df, {"prd_cost": 0.0})
    df = decode_codes(df, "prd_line", PRODUCT_LINE)
    return _finish(df, PRODUCTS, loaded_at)


def silver_sales(raw: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Order lines: integer dates parsed, sales and price repaired; no row dropped."""
    df = parse_int_dates(raw, ["sls_order_dt", "sls_ship_dt", "sls_due_dt"])
    df = reconcile_amounts(df, "sls_sales", "sls_quantity", "sls_price")
    return _finish(df, SALES, loaded_at)


def silver_demographics(raw: DataFrame, as_of: date, loaded_at: datetime | None = None) -> DataFrame:
    """Demographics: customer number conformed, future births nulled, gender normalized."""
    df = conform_keys(raw, "cid", keep_last=10)
    df = null_future_dates(df, ["bdate"], as_of)
    df = decode_codes(df, "gen", ERP_GENDER)
    return _finish(df, DEMOGRAPHICS, loaded_at)


def silver_locations(raw: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Locations: hyphens removed from the customer number, country aliases resolved."""
    df = conform_keys(raw, "cid", replace=("-", ""))
    df = standardize_aliases(df, "cntry", COUNTRY_ALIASES)
    return _finish(df, LOCATIONS, loaded_at)


def silver_categories(raw: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Categories: id written with hyphens like the product keys, text trimmed."""
    df = conform_keys(raw, "id", replace=("_", "-"))
    df = trim_text(df, ["cat", "subcat", "maintenance"])
    return _finish(df, CATEGORIES, loaded_at)


def build_silver(raw: RawTables, as_of: date, loaded_at: datetime | None = None) -> LazyTables:
    """All six silver tables, stamped with one load time, each built on first use."""
    stamp = loaded_at or datetime.now(UTC)
    return LazyTables(
        customers=lambda: silver_customers(raw.customers, stamp),
        products=lambda: silver_products(raw.products, stamp),
        sales=lambda: silver_sales(raw.sales, stamp),
        demographics=lambda: silver_demographics(raw.demographics, as_of, stamp),
        locations=lambda: silver_locations(raw.locations, stamp),
        categories=lambda: silver_categories(raw.categories, stamp),
    )
