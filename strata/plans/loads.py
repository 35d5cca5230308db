"""Warehouse loads: extracts to bronze, bronze to silver, silver to gold.

Each load is a full refresh table by table and returns one audit row per
table.  A failing table is recorded in the audit log with its error, and the
error is raised so that later steps do not run on stale input.  Reruns are
safe: every write goes to a new version folder and the catalog is repointed
only after the write succeeded.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.cleanse import conform_schema
from strata.plans import reports
from strata.plans.descriptions import GOLD_DESCRIPTIONS
from strata.plans.silver import (
    silver_categories,
    silver_customers,
    silver_demographics,
    silver_locations,
    silver_products,
    silver_sales,
)
from strata.plans.star import Star, dim_customers, dim_products, fact_sales
from strata.schemas import (
    BRONZE,
    BRONZE_SCHEMAS,
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    GOLD,
    GOLD_OBJECTS,
    LAYERS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SILVER,
    SILVER_SCHEMAS,
    SOURCE_TABLES,
)
from strata.sources.extracts import extract_path, read_extract, read_lines, sort_lines
from strata.sources.raw import RawTables
from strata.sources.warehouse import BATCH, Warehouse, audit_frame, audit_row, record_audit


# Bronze table of the extract lines that could not be loaded.
QUARANTINE = "quarantined_lines"


class LoadError(RuntimeError):
    """A table failed to load; the audit log holds the details."""


def _finish(warehouse: Warehouse, rows: list[tuple], error: BaseException | None, step: str) -> DataFrame:
    audit = audit_frame(warehouse.spark, rows)
    record_audit(warehouse, audit)
    if error is not None:
        failed = [r[1] for r in rows if r[4] != "ok"]
        raise LoadError(f"{step} failed for {', '.join(failed)}: {error}") from error
    return audit


def _load_tables(layer: str, steps: dict[str, Callable[[], tuple[int, int]]], parallelism: int) -> tuple[list[tuple], BaseException | None]:
    """Run independent table loads concurrently; audit rows come back in table order.

    Each step returns (rows_read, rows_written).  Spark runs jobs submitted
    from several threads side by side, so small tables no longer wait for
    large ones.  Every table gets its audit row, ok or failed; the first
    failure in table order is returned to be raised.
    """
    def run(table: str) -> tuple[tuple, BaseException | None]:
        started = time.monotonic()
        try:
            read, written = steps[table]()
            return audit_row(layer, table, read, written, started), None
        except Exception as exc:
            return audit_row(layer, table, None, None, started, exc), exc

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(run, list(steps)))
    rows = [r for r, _ in results]
    errors = [e for _, e in results if e is not None]
    return rows, (errors[0] if errors else None)


def load_bronze(spark: SparkSession, extract_dir: str, warehouse: Warehouse, mode: str = "FAILFAST",
                parallelism: int = len(SOURCE_TABLES)) -> DataFrame:
    """Land the six CSV extracts unchanged into typed bronze tables.

    rows_read is counted on the scan as the table is written; rows_written is
    the row count of the table now behind the name.
    """
    def step(table: str) -> Callable[[], tuple[int, int]]:
        def load() -> tuple[int, int]:
            df = read_extract(spark, extract_path(extract_dir, table), BRONZE_SCHEMAS[table], mode)
            read = warehouse.full_refresh(BRONZE, table, df)
            return read, warehouse.table(BRONZE, table).count()
        return load

    warehouse.ensure_layers()
    rows, error = _load_tables(BRONZE, {t: step(t) for t in SOURCE_TABLES}, parallelism)
    return _finish(warehouse, rows, error, "bronze load")


def load_damaged_extracts(spark: SparkSession, extract_dir: str, warehouse: Warehouse,
                          parallelism: int = len(SOURCE_TABLES)) -> DataFrame:
    """Land the sound lines of the six CSV extracts in bronze and the damaged ones in quarantine.

    However many lines are damaged, the load goes on.  Every line ends up
    either in its bronze table or, unchanged and with the reason, in the bronze
    table ``QUARANTINE``, which is returned: ``table_name``, ``reason``,
    ``first_field`` and ``line``.  Both are full refreshes.  The audit log counts all
    lines of a table as read and the sound ones as written.
    """
    lines = {t: sort_lines(read_lines(spark, extract_path(extract_dir, t)), BRONZE_SCHEMAS[t]) for t in SOURCE_TABLES}
    warehouse.ensure_layers()
    damaged = reduce(DataFrame.unionByName, (bad.select(F.lit(t).alias("table_name"), "*") for t, (_, bad) in lines.items()))
    warehouse.full_refresh(BRONZE, QUARANTINE, damaged)
    quarantined = warehouse.table(BRONZE, QUARANTINE)
    refused = {r["table_name"]: r["count"] for r in quarantined.groupBy("table_name").count().collect()}

    def step(table: str) -> Callable[[], tuple[int, int]]:
        def load() -> tuple[int, int]:
            written = warehouse.full_refresh(BRONZE, table, lines[table][0])
            return written + refused.get(table, 0), written
        return load

    rows, error = _load_tables(BRONZE, {t: step(t) for t in SOURCE_TABLES}, parallelism)
    _finish(warehouse, rows, error, "bronze load")
    return quarantined


def _silver_builders(as_of: date, loaded_at: datetime):
    return {
        CUSTOMERS: lambda df: silver_customers(df, loaded_at),
        PRODUCTS: lambda df: silver_products(df, loaded_at),
        SALES: lambda df: silver_sales(df, loaded_at),
        DEMOGRAPHICS: lambda df: silver_demographics(df, as_of, loaded_at),
        LOCATIONS: lambda df: silver_locations(df, loaded_at),
        CATEGORIES: lambda df: silver_categories(df, loaded_at),
    }


def load_silver(bronze: RawTables, warehouse: Warehouse, as_of: date, loaded_at: datetime | None = None,
                parallelism: int = len(SOURCE_TABLES)) -> DataFrame:
    """Rebuild the six silver tables from bronze, stamped with one load time.

    The six builds are independent and run concurrently; each applies its
    silver schema (column order, types, text width) and fails its table on
    text that is too long.
    """
    stamp = loaded_at or datetime.now(UTC)
    builders = _silver_builders(as_of, stamp)
    sources = bronze.by_name()

    def step(table: str) -> Callable[[], tuple[int, int]]:
        def load() -> tuple[int, int]:
            read = sources[table].count()
            return read, warehouse.full_refresh(SILVER, table, conform_schema(builders[table](sources[table]), SILVER_SCHEMAS[table]))
        return load

    warehouse.ensure_layers()
    rows, error = _load_tables(SILVER, {t: step(t) for t in SOURCE_TABLES}, parallelism)
    return _finish(warehouse, rows, error, "silver load")


def warehouse_layer(warehouse: Warehouse, layer: str) -> RawTables:
    """The six tables of a bronze or silver layer."""
    t = {name: warehouse.table(layer, name) for name in SOURCE_TABLES}
    return RawTables(t[CUSTOMERS], t[PRODUCTS], t[SALES], t[DEMOGRAPHICS], t[LOCATIONS], t[CATEGORIES])


def gold_star(warehouse: Warehouse) -> Star:
    """The published star, read back from the gold layer."""
    return Star(warehouse.table(GOLD, "dim_customers"), warehouse.table(GOLD, "dim_products"),
                warehouse.table(GOLD, "fact_sales"))


def _publish(warehouse: Warehouse, builds: dict[str, Callable[[], DataFrame]]) -> dict[str, int]:
    """Build and store gold objects side by side; rows of each."""
    with ThreadPoolExecutor(max_workers=len(builds)) as pool:
        futures = {name: pool.submit(lambda n=name: warehouse.full_refresh(GOLD, n, builds[n]())) for name in builds}
        return {name: f.result() for name, f in futures.items()}


def publish_reports(warehouse: Warehouse, as_of: date) -> dict[str, int]:
    """Publish both reports from the published star, and store its descriptions; rows of each report."""
    for name, (text, columns) in GOLD_DESCRIPTIONS.items():
        warehouse.describe(GOLD, name, text, columns)
    star = gold_star(warehouse)
    return _publish(warehouse, {
        "report_customers": lambda: reports.report_customers(star, as_of),
        "report_products": lambda: reports.report_products(star, as_of),
    })


def publish_gold(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Publish both dimensions, the fact and both reports from the silver layer.

    The dimensions are written first and the fact is built from the written
    dimensions, so its keys are exactly the published ones; the reports read
    the published star.  Returns (object_name, row_count) per object.
    """
    silver = warehouse_layer(warehouse, SILVER)
    warehouse.ensure_layers()
    counts = _publish(warehouse, {
        "dim_customers": lambda: dim_customers(silver.customers, silver.demographics, silver.locations),
        "dim_products": lambda: dim_products(silver.products, silver.categories),
    })
    # Lines keep the batch they came with, so that the batch can be replaced in the fact, too.
    lines = warehouse.with_batches(SILVER, SALES)
    dimensions = warehouse.table(GOLD, "dim_customers"), warehouse.table(GOLD, "dim_products")
    counts["fact_sales"] = warehouse.full_refresh(GOLD, "fact_sales", fact_sales(lines, *dimensions, keep=[BATCH]), batch_column=BATCH)
    counts |= publish_reports(warehouse, as_of)
    return warehouse.spark.createDataFrame([(name, counts[name]) for name in GOLD_OBJECTS], "object_name string, row_count bigint")


def publish_views(star: Star, as_of: date) -> list[str]:
    """Publish the star and both reports as temporary views of this session.

    The views are recomputed on every read (nothing is stored), which suits
    small data or a quick look; ``publish_gold`` materializes them instead.
    """
    objects = {
        "dim_customers": star.dim_customers,
        "dim_products": star.dim_products,
        "fact_sales": star.fact_sales,
        "report_customers": reports.report_customers(star, as_of),
        "report_products": reports.report_products(star, as_of),
    }
    for name, df in objects.items():
        df.createOrReplaceTempView(name)
    return list(objects)


def refresh_warehouse(spark: SparkSession, extract_dir: str, warehouse: Warehouse, as_of: date) -> DataFrame:
    """Run bronze load, silver load and gold publish in order.

    A failure stops the later steps and is raised.  Returns (layer,
    table_name, row_count) for every table written.
    """
    bronze_audit = load_bronze(spark, extract_dir, warehouse)
    silver_audit = load_silver(warehouse_layer(warehouse, BRONZE), warehouse, as_of)
    gold = publish_gold(warehouse, as_of)
    return (bronze_audit.select("layer", "table_name", F.col("rows_written").alias("row_count"))
            .unionByName(silver_audit.select("layer", "table_name", F.col("rows_written").alias("row_count")))
            .unionByName(gold.select(F.lit(GOLD).alias("layer"), F.col("object_name").alias("table_name"), "row_count")))


def table_census(warehouse: Warehouse, layers: tuple[str, ...] = LAYERS) -> DataFrame:
    """Every table and view of the given layers with its row count, in one job."""
    parts = []
    for layer in layers:
        for name, kind in warehouse.tables(layer):
            parts.append(warehouse.table(layer, name).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.lit(kind).alias("table_type"), "row_count"))
    return _union(parts, "layer string, table_name string, table_type string, row_count bigint", warehouse.spark)


def column_census(warehouse: Warehouse, layers: tuple[str, ...] = LAYERS) -> DataFrame:
    """Every column of every table in the given layers: position, Spark type and non-null count.

    Each table is scanned once, with one count per column in one aggregate.
    Pass ``layers=("gold",)`` for the published star and reports only.
    """
    parts = []
    for layer in layers:
        for name, _ in warehouse.tables(layer):
            df = warehouse.table(layer, name)
            fields = df.schema.fields
            agg = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
            entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("ordinal_position"),
                                F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"c{i}").alias("non_null_count"))
                       for i, f in enumerate(fields)]
            parts.append(agg.select(F.inline(F.array(*entries))).select(
                F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "column_name", "ordinal_position",
                "data_type", F.col("non_null_count").cast("long")))
    return _union(parts, "layer string, table_name string, column_name string, ordinal_position int, "
                         "data_type string, non_null_count bigint", warehouse.spark)


def _union(parts: list[DataFrame], schema: str, spark: SparkSession) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
