"""Loads of extracts with damaged lines.  All lines are made up for the tests."""

from __future__ import annotations

from pathlib import Path

from strata.plans import loads
from strata.schemas import BRONZE, BRONZE_SCHEMAS, LOCATIONS, SALES, SOURCE_TABLES
from strata.sources.extracts import EXTRACT_FILES, sort_lines
from strata.sources.warehouse import Warehouse, audit_log

GOOD = ["SO1,BK-1,7,20240101,20240102,20240103,10,1,10", " SO2 ,BK-2,,,,,,,", "SO1,BK-1,7,20240101,20240102,20240103,10,1,10"]
DAMAGED = {
    "SO3,BK-1,7,20240101,20240102,20240103,10,1": "field_count",
    "SO4,BK-1,7,20240101,20240102,20240103,10,1,10,x": "field_count",
    "SO5,BK-1,7,20240101,20240102,20240103,10,two,ten": "sls_quantity",
    "SO6,BK-1, ,20240101,20240102,20240103,10,1,10 ": "sls_cust_id",
    "no comma\x01at all": "field_count",
    "SO\x01seven,BK-1,x,20240101,20240102,20240103,10,1,10": "sls_cust_id",
    ",,,,,,,,,": "field_count",
}


def _extracts(folder: Path) -> str:
    for table in SOURCE_TABLES:
        path = folder / EXTRACT_FILES[table]
        path.parent.mkdir(exist_ok=True)
        path.write_text(",".join(BRONZE_SCHEMAS[table].names).upper() + "\n")
    # Two part files, each with its header; the second ends without a line break.
    sales = folder / EXTRACT_FILES[SALES]
    header = sales.read_text()
    sales.unlink()
    sales.mkdir()
    (sales / "1.csv").write_text(header + "\n".join([*GOOD, *DAMAGED]) + "\n")
    (sales / "2.csv").write_text(header + next(iter(DAMAGED)))
    (folder / EXTRACT_FILES[LOCATIONS]).write_text("cid,cntry\nAW-1,DE\nAW-2, \nAW-3\n")
    return str(folder)


def test_every_line_is_loaded_or_quarantined(spark, tmp_path):
    extracts = tmp_path / "extracts"
    extracts.mkdir()
    warehouse = Warehouse(spark, str(tmp_path / "wh"), namespace="damaged_")
    expected = sorted([(SALES, reason, line.split(",")[0], line) for line, reason in [*DAMAGED.items(), next(iter(DAMAGED.items()))]]
                      + [(LOCATIONS, "field_count", "AW-3", "AW-3")])
    folder = _extracts(extracts)
    for _ in range(2):  # a second run gives the same tables
        found = loads.load_damaged_extracts(spark, folder, warehouse)
        assert found.columns == ["table_name", "reason", "first_field", "line"]
        assert sorted(map(tuple, found.collect())) == expected
        sales = warehouse.table(BRONZE, SALES)
        assert sales.schema == BRONZE_SCHEMAS[SALES]
        assert sorted((r.sls_ord_num, r.sls_cust_id, r.sls_quantity) for r in sales.collect() if r.sls_cust_id) == [("SO1", 7, 1)] * 2
        assert [tuple(r) for r in sales.where("sls_cust_id IS NULL").collect()] == [(" SO2 ", "BK-2", *[None] * 7)]
        assert sorted(map(tuple, warehouse.table(BRONZE, LOCATIONS).collect())) == [("AW-1", "DE"), ("AW-2", " ")]
    counts = {(r.table_name, r.rows_read, r.rows_written) for r in audit_log(warehouse).collect()}
    assert (SALES, 11, 3) in counts and (LOCATIONS, 3, 2) in counts


def test_each_line_is_parsed_once(spark):
    sound, _ = sort_lines(spark.createDataFrame([(line,) for line in GOOD], "line string"), BRONZE_SCHEMAS[SALES])
    assert sound.count() == len(GOOD)
    assert sound._jdf.queryExecution().optimizedPlan().toString().count("from_csv") == 1
