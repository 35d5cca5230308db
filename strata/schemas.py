"""Fixed schemas of the warehouse tables, layer by layer.

Raw extracts are typed on arrival and never inferred.  Silver adds the load
timestamp and narrows money to integers; gold is the star schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
LAYERS = (BRONZE, SILVER, GOLD)

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

# The six source tables in load order: three CRM extracts, then three ERP ones.
SOURCE_TABLES = (CUSTOMERS, PRODUCTS, SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES)

# Published gold objects in build order.
GOLD_OBJECTS = ("dim_customers", "dim_products", "fact_sales", "report_customers", "report_products")

# Longest text a warehouse column may hold, in characters.
TEXT_WIDTH = 50


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def _schema(columns: str) -> T.StructType:
    """Build a nullable schema from ``"name TYPE, name TYPE, ..."``."""
    fields = []
    for column in columns.split(","):
        name, type_name = column.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


BRONZE_SCHEMAS: dict[str, T.StructType] = {
    CUSTOMERS: _schema(
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE"
    ),
    PRODUCTS: _schema(
        "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost DOUBLE, prd_line STRING, "
        "prd_start_dt DATE, prd_end_dt DATE"
    ),
    SALES: _schema(
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, "
        "sls_ship_dt INT, sls_due_dt INT, sls_sales DOUBLE, sls_quantity INT, sls_price DOUBLE"
    ),
    DEMOGRAPHICS: _schema("cid STRING, bdate DATE, gen STRING"),
    LOCATIONS: _schema("cid STRING, cntry STRING"),
    CATEGORIES: _schema("id STRING, cat STRING, subcat STRING, maintenance STRING"),
}

SILVER_SCHEMAS: dict[str, T.StructType] = {
    CUSTOMERS: _schema(
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE, "
        "dwh_create_date TIMESTAMP_NTZ"
    ),
    PRODUCTS: _schema(
        "prd_id BIGINT, prd_cat_id STRING, prd_key STRING, prd_nm STRING, prd_cost INT, "
        "prd_line STRING, prd_start_dt DATE, prd_end_dt DATE, dwh_create_date TIMESTAMP_NTZ"
    ),
    SALES: _schema(
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt DATE, "
        "sls_ship_dt DATE, sls_due_dt DATE, sls_sales INT, sls_quantity INT, sls_price INT, "
        "dwh_create_date TIMESTAMP_NTZ"
    ),
    DEMOGRAPHICS: _schema("cid STRING, bdate DATE, gen STRING, dwh_create_date TIMESTAMP_NTZ"),
    LOCATIONS: _schema("cid STRING, cntry STRING, dwh_create_date TIMESTAMP_NTZ"),
    CATEGORIES: _schema(
        "id STRING, cat STRING, subcat STRING, maintenance STRING, dwh_create_date TIMESTAMP_NTZ"
    ),
}

GOLD_SCHEMAS: dict[str, T.StructType] = {
    "dim_customers": _schema(
        "customer_key BIGINT, customer_id BIGINT, customer_number STRING, first_name STRING, "
        "last_name STRING, country STRING, marital_status STRING, gender STRING, "
        "birthdate DATE, create_date DATE"
    ),
    "dim_products": _schema(
        "product_key BIGINT, product_id BIGINT, product_number STRING, product_name STRING, "
        "category_id STRING, category STRING, subcategory STRING, maintenance STRING, "
        "cost INT, product_line STRING, start_date DATE"
    ),
    "fact_sales": _schema(
        "order_number STRING, product_key BIGINT, customer_key BIGINT, order_date DATE, "
        "shipping_date DATE, due_date DATE, sales_amount INT, quantity INT, price INT"
    ),
    "report_customers": _schema(
        "customer_key BIGINT, customer_name STRING, age INT, age_group STRING, "
        "month_lifespan INT, total_sales BIGINT, segment_spending STRING, total_orders BIGINT, "
        "total_quantity BIGINT, total_products BIGINT, last_order_date DATE, month_recency INT, "
        "avg_order_value DOUBLE, avg_monthly_spend DOUBLE"
    ),
    "report_products": _schema(
        "product_key BIGINT, product_name STRING, category STRING, subcategory STRING, "
        "cost INT, total_orders BIGINT, total_sales BIGINT, total_quantity BIGINT, "
        "total_customers BIGINT, month_lifespan INT, last_order_date DATE, "
        "product_performance STRING, month_recency INT, avg_order_revenue DOUBLE, "
        "avg_sale_per_unit DOUBLE, avg_monthly_revenue DOUBLE"
    ),
}

