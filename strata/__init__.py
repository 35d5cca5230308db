"""strata: a retail sales warehouse on Spark.

Raw CRM and ERP extracts land in a bronze layer, are cleaned and aligned in a
silver layer, and are joined into a gold star schema (customers, products,
sales) with exploration queries, KPI reports and data-quality checks on top.
Every step is a DataFrame transformation built from Spark's own functions.
"""

__version__ = "0.1.0"
