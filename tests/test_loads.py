"""Extract-to-warehouse loads: exact round trip, reruns, failures and audit rows."""

from __future__ import annotations

import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from strata.plans import loads
from strata.schemas import BRONZE, GOLD_OBJECTS, SILVER, SOURCE_TABLES
from strata.sources.extracts import EXTRACT_FILES
from strata.sources.raw import raw_table
from strata.sources.warehouse import Warehouse

AS_OF = date(2025, 7, 1)
WRITE = {"header": "true", "quote": "", "nullValue": "", "emptyValue": "",
         "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _write_extracts(spark, source_dir: str, upper_names: bool = False) -> str:
    root = tempfile.mkdtemp(prefix="extracts-")
    for table in SOURCE_TABLES:
        name = EXTRACT_FILES[table]
        if upper_names:
            folder, file = name.split("/")
            name = f"{folder}/{file.upper().replace('.CSV', '.csv')}"
        raw_table(spark, source_dir, table).write.options(**WRITE).csv(f"{root}/{name}")
    return root


@pytest.fixture(scope="module")
def loaded(spark, odd_dir):
    extracts = _write_extracts(spark, odd_dir, upper_names=True)
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), namespace="t_")
    audit = loads.load_bronze(spark, extracts, warehouse)
    return extracts, warehouse, audit


def test_bronze_equals_source_tables(spark, odd_dir, loaded):
    _, warehouse, audit = loaded
    for table in SOURCE_TABLES:
        source = raw_table(spark, odd_dir, table)
        bronze = warehouse.table(BRONZE, table)
        assert bronze.schema == source.schema
        assert bronze.exceptAll(source).count() == 0 and source.exceptAll(bronze).count() == 0
    rows = {r.table_name: r for r in audit.collect()}
    assert set(rows) == set(SOURCE_TABLES)
    for table, r in rows.items():
        assert r.status == "ok" and r.error is None and r.rows_read == r.rows_written == raw_table(spark, odd_dir, table).count()


def test_rerun_gives_same_tables(spark, loaded):
    extracts, warehouse, _ = loaded
    before = {t: warehouse.table(BRONZE, t).count() for t in SOURCE_TABLES}
    files_before = set(warehouse.table(BRONZE, "crm_sales_details").inputFiles())
    again = Warehouse(spark, warehouse.root, namespace=warehouse.namespace)
    loads.load_bronze(spark, extracts, again)
    assert {t: again.table(BRONZE, t).count() for t in SOURCE_TABLES} == before
    # The name now reads the new version only.
    assert not files_before & set(again.table(BRONZE, "crm_sales_details").inputFiles())


def test_silver_and_gold_counts(spark, loaded):
    _, warehouse, _ = loaded
    audit = loads.load_silver(loads.warehouse_layer(warehouse, BRONZE), warehouse, AS_OF)
    assert [r.table_name for r in audit.collect()] == list(SOURCE_TABLES)
    stamps = [warehouse.table(SILVER, t).select("dwh_create_date").distinct().count() for t in SOURCE_TABLES]
    assert stamps == [1] * 6
    gold = {r.object_name: r.row_count for r in loads.publish_gold(warehouse, AS_OF).collect()}
    assert list(gold) == list(GOLD_OBJECTS)
    star = loads.gold_star(warehouse)
    assert gold["fact_sales"] == star.fact_sales.count()
    census = {(r.layer, r.table_name): r.row_count for r in loads.table_census(warehouse).collect()}
    assert len(census) == 17 and census[("gold", "fact_sales")] == gold["fact_sales"]
    columns = loads.column_census(warehouse)
    assert columns.where((F.col("table_name") == "crm_prd_info") & (F.col("layer") == "silver")).count() == 9


def test_malformed_extract_is_recorded_and_raised(spark):
    root = tempfile.mkdtemp(prefix="bad-extracts-")
    # Made-up rows for the test; the second line of the customer extract has a non-numeric id.
    rows = {
        "source_crm/cust_info.csv": "cst_id,cst_key,a,b,c,d,e\n1,AW00000001,Ann,Lee,S,F,2020-01-01\nxx,AW2,,,,,\n",
    }
    for path, text in rows.items():
        spark.sparkContext.parallelize([text], 1).saveAsTextFile(f"{root}/{path}")
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), namespace="bad_")
    with pytest.raises(loads.LoadError):
        loads.load_bronze(spark, root, warehouse)
    from strata.sources.warehouse import audit_log
    log = {r.table_name: r for r in audit_log(warehouse).collect()}
    assert set(log) == set(SOURCE_TABLES)
    assert log["crm_cust_info"].status == "failed" and log["crm_cust_info"].error
    assert log["crm_cust_info"].rows_written is None


def test_text_over_width_fails_silver(spark, small_dir):
    from strata.sources.raw import read_raw_tables
    raw = read_raw_tables(spark, small_dir)
    # A made-up name longer than the 50-character limit.
    long_name = raw.customers.limit(1).withColumn("cst_id", F.lit(-1).cast("bigint")).withColumn("cst_firstname", F.lit("x" * 51))
    bronze = raw.__class__(raw.customers.unionByName(long_name), raw.products, raw.sales,
                           raw.demographics, raw.locations, raw.categories)
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), namespace="wide_")
    with pytest.raises(loads.LoadError):
        loads.load_silver(bronze, warehouse, AS_OF)


def test_permissive_read_keeps_malformed_line(spark):
    from strata.schemas import BRONZE_SCHEMAS
    from strata.sources.extracts import read_extract
    root = tempfile.mkdtemp(prefix="permissive-")
    # Made-up extract: the second data line has a non-numeric id.
    text = "cst_id,cst_key,a,b,c,d,e\n1,AW00000001, Ann ,Lee,S,F,2020-01-01\nxx,AW2,,,,,\n"
    spark.sparkContext.parallelize([text], 1).saveAsTextFile(f"{root}/cust")
    df = read_extract(spark, f"{root}/cust", BRONZE_SCHEMAS["crm_cust_info"], mode="PERMISSIVE", corrupt_column="_bad")
    rows = sorted(df.collect(), key=lambda r: r.cst_key)
    assert [(r.cst_id, r.cst_key, r.cst_firstname, r._bad) for r in rows] == [
        (1, "AW00000001", " Ann ", None), (None, "AW2", None, "xx,AW2,,,,,")]


def test_gold_only_census_and_views(spark, loaded, small_dir):
    from strata import jobs
    _, warehouse, _ = loaded
    loads.load_silver(loads.warehouse_layer(warehouse, BRONZE), warehouse, AS_OF)
    loads.publish_gold(warehouse, AS_OF)
    gold_tables = {r.table_name for r in loads.table_census(warehouse, layers=("gold",)).collect()}
    assert gold_tables == set(GOLD_OBJECTS)
    assert {r.layer for r in loads.column_census(warehouse, layers=("gold",)).collect()} == {"gold"}
    names = loads.publish_views(jobs.star_schema(spark, small_dir), AS_OF)
    assert spark.table("report_customers").count() == jobs.report_customers(spark, small_dir).count()
    assert names == list(GOLD_OBJECTS)


def test_silver_scorecard_shows_cleaned_defects_gone(spark, odd_dir):
    from strata import jobs
    from strata.plans import quality
    card = {(r.table_name, r.check_name): r.violations
            for r in quality.quality_scorecard(jobs.silver_tables(spark, odd_dir), AS_OF).collect()}
    for check in [("crm_cust_info", "domain_cst_gndr"), ("crm_cust_info", "domain_cst_marital_status"),
                  ("crm_cust_info", "untrimmed_cst_firstname"), ("crm_cust_info", "null_cst_id"),
                  ("crm_cust_info", "duplicate_key"), ("erp_cust_az12", "future_birthdate"),
                  ("crm_prd_info", "version_chronology"), ("crm_prd_info", "null_prd_cost")]:
        assert card[check] == 0, check


def test_stored_tables_are_compressed_with_zstd(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), namespace="packed_")
    warehouse.full_refresh(BRONZE, "numbers", spark.range(3))
    warehouse.append_batch(BRONZE, "numbers", spark.range(3, 5), "later")
    files = warehouse.table(BRONZE, "numbers").inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)
    assert warehouse.table(BRONZE, "numbers").count() == 5
