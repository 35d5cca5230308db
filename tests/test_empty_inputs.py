"""Every job runs on empty tables and returns no rows where there is nothing to report."""

from __future__ import annotations

import tempfile

import pytest

from strata import jobs
from strata.schemas import BRONZE_SCHEMAS

_JOBS = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
         and getattr(getattr(jobs, n), "__module__", "") == "strata.jobs"
         and n not in {"silver_tables", "star_schema", "open_warehouse", "load_bronze", "refresh_warehouse"}]


@pytest.fixture(scope="module")
def empty_dir(spark) -> str:
    root = tempfile.mkdtemp(prefix="empty-tables-")
    for name, schema in BRONZE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("name", _JOBS)
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    rows = getattr(jobs, name)(spark, empty_dir).collect()
    if name in {"key_metrics", "conditional_counts", "date_validity_counts", "numeric_profile", "approx_numeric_profile",
                "completeness", "row_uniqueness", "key_cardinality", "quality_scorecard", "silver_scorecard", "gold_integrity_checks",
                "customer_date_range", "order_date_range", "load_silver", "publish_gold", "sales_reconciliation", "column_dependencies"}:
        assert rows, f"{name} should still report its fixed rows"
    else:
        assert rows == [], f"{name} found something in empty tables"
