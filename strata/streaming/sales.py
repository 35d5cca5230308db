"""Order lines as they arrive: bronze landing of CSV files and silver cleaning.

Both jobs are append-only and stateless: each order line is cleaned on its
own, so no state store is needed and any batch boundary gives the same table.
They append to the tables that the batch loads write and the gold layer reads.
"""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata.plans.silver import silver_sales
from strata.schemas import BRONZE, BRONZE_SCHEMAS, SALES, SILVER
from strata.sources.extracts import CSV_READ_OPTIONS
from strata.sources.warehouse import Warehouse

# Spark skips files that are older than this, measured from the newest one it has seen; late files must land.
MAX_FILE_AGE = "36500d"


def _start(df: DataFrame, warehouse: Warehouse, layer: str, checkpoint: str, name: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    # With the same checkpoint, a retried batch has the same number and rows, hence the same name.
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]

    def land(batch: DataFrame, number: int) -> None:
        warehouse.append_batch(layer, SALES, batch, f"{stream}-{number}")

    writer = df.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint).queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_sales_files(
    spark: SparkSession,
    landing_dir: str,
    warehouse: Warehouse,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    mode: str = "FAILFAST",
) -> StreamingQuery:
    """Append order-line CSV files from ``landing_dir`` to the warehouse's bronze sales table.

    Files are read by position with the fixed bronze schema (header skipped,
    padding kept, empty field as NULL).  The checkpoint records which files
    were taken, so a restart picks up only new files.  ``available_now``
    processes everything present and stops; otherwise the query keeps running
    on ``processing_time``.
    """
    reader = spark.readStream.schema(BRONZE_SCHEMAS[SALES]).options(**CSV_READ_OPTIONS).option("mode", mode).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _start(reader.csv(landing_dir), warehouse, BRONZE, checkpoint, "ingest_sales_files", available_now, processing_time)


def stream_silver_sales(
    spark: SparkSession,
    bronze_dir: str,
    warehouse: Warehouse,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    loaded_at: datetime | None = None,
) -> StreamingQuery:
    """Clean order lines that arrive below ``bronze_dir`` (Parquet) and append them to the silver sales table.

    Uses the same rules as the batch silver build; each run stamps its own
    load time.
    """
    reader = (spark.readStream.schema(BRONZE_SCHEMAS[SALES]).option("maxFileAge", MAX_FILE_AGE)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    cleaned = silver_sales(reader.parquet(bronze_dir), loaded_at)
    return _start(cleaned, warehouse, SILVER, checkpoint, "stream_silver_sales", available_now, processing_time)
