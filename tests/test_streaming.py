"""Streaming loads: whatever the batches and restarts, every row lands once."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from strata.plans.silver import silver_sales
from strata.schemas import BRONZE, SALES, SILVER
from strata.sources.raw import raw_table
from strata.sources.warehouse import Warehouse
from strata.streaming.sales import ingest_sales_files, stream_silver_sales

WRITE = {"header": "true", "quote": "", "nullValue": "", "emptyValue": "",
         "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _pieces(df, n):
    # Consecutive pieces by order number, so repeated rows arrive in different files.
    bucket = F.abs(F.xxhash64("sls_ord_num", "sls_prd_key")) % n
    return [df.where(bucket == i) for i in range(n)]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_files_resumes_without_loss_or_repeats(spark, odd_dir):
    sales = raw_table(spark, odd_dir, "crm_sales_details")
    base = tempfile.mkdtemp(prefix="ingest-")
    landing, ckpt = f"{base}/landing", f"{base}/ckpt"
    # The first piece comes with a batch load; the stream adds the others to the same table.
    warehouse = Warehouse(spark, f"{base}/warehouse", namespace="ingest_")
    loaded, *arriving = _pieces(sales, 4)
    warehouse.full_refresh(BRONZE, SALES, loaded)
    for i, piece in enumerate(arriving):
        piece.write.mode("append").options(**WRITE).csv(landing)
        query = ingest_sales_files(spark, landing, warehouse, ckpt, max_files_per_trigger=1)
        if i == 1:
            query.stop()
            query = ingest_sales_files(spark, landing, warehouse, ckpt, max_files_per_trigger=1)
        query.awaitTermination()
    # A further run with nothing new adds nothing.
    ingest_sales_files(spark, landing, warehouse, ckpt).awaitTermination()
    assert _same(warehouse.table(BRONZE, SALES), sales)


def test_silver_stream_equals_batch_build(spark, odd_dir):
    sales = raw_table(spark, odd_dir, "crm_sales_details")
    base = tempfile.mkdtemp(prefix="stream-")
    landing, ckpt = f"{base}/bronze", f"{base}/ckpt"
    warehouse = Warehouse(spark, f"{base}/warehouse", namespace="stream_")
    for piece in _pieces(sales, 3):
        piece.write.mode("append").parquet(landing)
        stream_silver_sales(spark, landing, warehouse, ckpt, max_files_per_trigger=2).awaitTermination()
    streamed = warehouse.table(SILVER, SALES).drop("dwh_create_date")
    assert _same(streamed, silver_sales(sales).drop("dwh_create_date"))


def test_a_retried_batch_is_written_once(spark):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="retry-"), namespace="retry_")
    rows = spark.range(3).withColumnRenamed("id", "n")
    for batch in ("a", "a", "b"):
        warehouse.append_batch(BRONZE, "numbers", rows, batch)
    assert warehouse.table(BRONZE, "numbers").count() == 6
