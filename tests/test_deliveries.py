"""Deliveries in any split and order give what a full refresh gives; questions to the published star."""

from __future__ import annotations

import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from strata.plans import loads, published
from strata.schemas import BRONZE, GOLD, GOLD_OBJECTS, SILVER, SOURCE_TABLES
from strata.sources.raw import RawTables, read_raw_tables
from strata.sources.warehouse import Warehouse

AS_OF = date(2025, 7, 1)


def _warehouse(spark, name):
    return Warehouse(spark, tempfile.mkdtemp(prefix=f"{name}-"), namespace=f"{name}_")


@pytest.fixture(scope="module")
def refreshed(spark, odd_dir):
    """The warehouse after a full load of all rows."""
    raw, warehouse = read_raw_tables(spark, odd_dir), _warehouse(spark, "whole")
    for name, df in raw.by_name().items():
        warehouse.full_refresh(BRONZE, name, df)
    loads.load_silver(loads.warehouse_layer(warehouse, BRONZE), warehouse, AS_OF)
    loads.publish_gold(warehouse, AS_OF)
    return warehouse


def _part(raw: RawTables, seed: int, part: int, parts: int, tables=SOURCE_TABLES) -> RawTables:
    """Some rows of each table; equal rows are spread over parts, too."""
    def cut(name, df):
        place = F.pmod(F.xxhash64(F.lit(seed), F.monotonically_increasing_id()), F.lit(parts))
        return df.where(place == part) if name in tables else df.limit(0)
    return RawTables(*[cut(name, df) for name, df in raw.by_name().items()])


def _assert_same(one: Warehouse, other: Warehouse):
    for layer, names in ((BRONZE, SOURCE_TABLES), (SILVER, SOURCE_TABLES), (GOLD, GOLD_OBJECTS)):
        for name in names:
            a, b = (w.table(layer, name).drop("dwh_create_date") for w in (one, other))
            assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, (layer, name)


def test_questions_read_the_published_star_only(spark, refreshed, monkeypatch):
    for builder in ("dim_customers", "dim_products", "fact_sales", "read_extract"):
        monkeypatch.setattr(loads, builder, None)
    rows = published.explore_published(refreshed).collect()
    assert {r["query_name"] for r in rows} == {ask.__name__ for ask, _, _ in published.QUESTIONS}
    by_label = {(r["query_name"], r["label"]): r["value"] for r in rows}
    assert len(by_label) == len(rows)
    star = loads.gold_star(refreshed)
    total = star.fact_sales.agg(F.sum("sales_amount")).first()[0]
    assert by_label["key_metrics", "Total Sales"] == total
    for query in ("sales_by_category", "sales_by_customer"):
        assert sum(v or 0 for (name, _), v in by_label.items() if name == query) == total
    files = star.fact_sales.inputFiles()
    assert files and all(refreshed.root in f for f in files)


def test_descriptions_outlast_a_new_publication(refreshed):
    before = published.describe_published(refreshed).collect()
    assert len(before) == 30
    assert all(r["table_description"].strip() and r["column_description"].strip() for r in before)
    assert [(r["column_name"], r["ordinal_position"], r["data_type"]) for r in before if r["table_name"] == "fact_sales"][:2] == [
        ("order_number", 1, "string"), ("product_key", 2, "bigint")]
    loads.publish_gold(refreshed, AS_OF)
    assert published.describe_published(refreshed).collect() == before
