"""End-to-end load tests using two small CSV files with hand-computed expected results."""

import shutil
from decimal import Decimal

import pytest

from starloom import (
    Hierarchy,
    LoadOptions,
    LoadRefused,
    Warehouse,
    cli,
    load_cleaned,
    load_csv_files,
    slice_warehouse,
)
from starloom.jobs.audit import audit_load
from starloom.operators.cube import sales_cube, sort_totals_first
from starloom.sources.warehouse import STAR_TABLES
from tests.helpers import collect_rows, stop_before_writing, collect_as_text

# Synthetic orders with deliberate data quality issues.
HEADER = "Order ID,Product,Quantity Ordered,Price Each,Order Date,Purchase Address"
SPRING_CSV = f"""{HEADER}
101,Cable,2,11.95,04/19/19 08:46,"917 1st St, Dallas, TX 75001"
,,,,,
102,Phone,1,600,04/12/19 14:38,"669 Spruce St, Los Angeles, CA 90001"
{HEADER}
103,Cable,1,11.95,04/20/19 09:00,"10 Oak St, Austin, TX 73301"
103,Cable,1,11.95,04/20/19 09:00,"10 Oak St, Austin, TX 73301"
104,Phone,1,600,04/20/19 10:00,"9 Elm St, Dallas, TX 75001"
104,Cable,3,11.95,04/20/19 10:00,"9 Elm St, Dallas, TX 75001"
105, Cable ,1,12.5,07/01/19 00:05,"917 1st St, Dallas, TX 75001"
106,Phone,1,,07/02/19 11:00,"10 Oak St, Austin, TX 73301"
"""
AUGUST_CSV = f"""{HEADER}
201,Adapter,1,5.00,08/01/19 12:00,"1 Ash St, Dallas, TX 75001"
202,Cable,1,11.95,08/02/19 12:00,"9 Elm St, Dallas, TX 75001"
203,Cable,1,11.95,08/02/19 12:00,"9 Elm St,Dallas,TX 75001"
204,Cable,1
"""


def write_upload(directory, name: str, content: str) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    (directory / name).write_text(content)
    return str(directory / name)


def snapshot_tables(warehouse: Warehouse) -> dict:
    return {
        name: collect_rows(warehouse.tables()[name].read())
        for name in (*STAR_TABLES, "cube")
    }


def grand_total(warehouse: Warehouse) -> Decimal:
    return sort_totals_first(warehouse.cube.read()).first().total_sales_sum


def copy_warehouse(warehouse: Warehouse, directory) -> Warehouse:
    return Warehouse(
        warehouse.spark, str(shutil.copytree(warehouse.folder, directory / "copy"))
    )


@pytest.fixture(scope="module")
def spring(spark, tmp_path_factory) -> Warehouse:
    directory = tmp_path_factory.mktemp("spring")
    duplicate_uploads = [
        write_upload(directory / sender, "spring.csv", SPRING_CSV) for sender in "ab"
    ]
    report = load_csv_files(spark, duplicate_uploads, str(directory / "warehouse"))
    assert collect_as_text(report.files, "file_name") == [("spring.csv",)]
    assert report.cube_has_rows
    return Warehouse(spark, str(directory / "warehouse"))


@pytest.fixture(scope="module")
def august(spark, spring, tmp_path_factory) -> Warehouse:
    directory = tmp_path_factory.mktemp("august")
    warehouse = copy_warehouse(spring, directory)
    load_csv_files(
        spark, [write_upload(directory, "august.csv", AUGUST_CSV)], warehouse.folder
    )
    return warehouse


def test_initial_load(spring):
    assert collect_as_text(spring.products.read()) == [
        ("PK_0001", "PID_0001", "Cable", "11.95", "2019-04-19 08:46:00", "N", "I"),
        ("PK_0002", "PID_0001", "Cable", "12.50", "2019-07-01 00:05:00", "Y", "U"),
        ("PK_0003", "PID_0002", "Phone", "600.00", "2019-04-12 14:38:00", "Y", "I"),
    ]
    assert collect_as_text(spring.facts.read()) == [
        (101, "PID_0001", "TX75001C2S2", "D201901020419", 2, "23.90"),
        (102, "PID_0002", "CA90001C1S1", "D201901020412", 1, "600.00"),
        (103, "PID_0001", "TX73301C1S1", "D201901020420", 1, "11.95"),
        (105, "PID_0001", "TX75001C2S2", "D201902030701", 1, "12.50"),
        (106, "PID_0002", "TX75001C2S1", "D201901020420", 1, "600.00"),
        (107, "PID_0001", "TX75001C2S1", "D201901020420", 3, "35.85"),
    ]
    assert grand_total(spring) == Decimal("1284.20")


def test_audit_accounts_for_every_landing_row(spring):
    audit_load(spring, spring.landing.read())
    assert dict(collect_as_text(spring.load_log.read(), "measure", "row_count")) == {
        "landing": 10,
        "incomplete": 2,
        "header": 1,
        "bad_cast": 0,
        "fast_path": 1,
        "for_cleaning": 6,
        "duplicate_groups": 1,
        "surplus_copies": 1,
        "cleaned": 6,
        "rekeyed": 2,
        "unplaceable": 0,
        "product_versions": 3,
        "locations": 12,
        "periods": 11,
        "facts": 6,
        "cube_cells": 32,
    }


@pytest.mark.parametrize(
    "filters, cells",
    [
        ((None, None, None), 32),
        ((None, None, "PID_0002"), 7),
        (("Q20190102", None, None), 16),
        ((None, "TX", None), 16),
        (("Q20190102", "TX", None), 7),
        (("D201901020420", "TX", None), 5),
        (("Y2019", "TX", "PID_0002"), 1),
        (("Y2018", "tx", None), 0),
    ],
)
def test_slice_is_subset_of_stored_cube(spring, any_size, filters, cells):
    slice_rows = collect_rows(slice_warehouse(spring, *filters))
    assert slice_rows.total() == cells
    assert slice_rows <= collect_rows(spring.cube.read())


def test_selects_members_by_node_and_grain(spring):
    periods = Hierarchy.of_time(spring.periods.read())
    locations = Hierarchy.of_locations(spring.locations.read())
    assert [periods.select("Y2019", grain).count() for grain in (None, 1, 4, -1)] == [
        10,
        2,
        1,
        0,
    ]
    assert [locations.select("TX", grain).count() for grain in (None, 0)] == [7, 3]
    assert locations.select("TX75001", 3).isEmpty()
    assert collect_as_text(locations.select(grain=0), "location_id") == [
        ("CA",),
        ("TX",),
    ]


def test_incremental_load_preserves_existing_keys(spring, august):
    assert collect_as_text(
        august.products.read(), "product_key", "product_id", "active_status"
    ) == [
        ("PK_0001", "PID_0001", "N"),
        ("PK_0002", "PID_0001", "N"),
        ("PK_0003", "PID_0002", "Y"),
        ("PK_0004", "PID_0003", "Y"),
        ("PK_0005", "PID_0001", "Y"),
    ]
    assert collect_as_text(august.facts.read()) == collect_as_text(
        spring.facts.read()
    ) + [
        (201, "PID_0003", "TX75001C2S3", "D201902030801", 1, "5.00"),
        (202, "PID_0001", "TX75001C2S1", "D201902030802", 1, "11.95"),
    ]
    assert (august.locations.read().count(), august.periods.read().count()) == (13, 14)
    assert collect_rows(august.cube.read()) == collect_rows(
        sales_cube(august.facts.read())
    )
    assert grand_total(august) == Decimal("1301.15")
    assert collect_as_text(
        august.quarantine.read(), "reason", "order_id", "file_name", "raw_text"
    ) == [
        ("malformed", None, "august.csv", "204,Cable,1"),
        ("unplaceable", "203", "august.csv", None),
    ]


def test_rejected_rows_include_source_lineage(spring, august):
    lineage_columns = ("file_id", "file_name", "record_no", "reason", "copies")
    assert collect_as_text(spring.invalid.read(), *lineage_columns) == [
        (1, "spring.csv", 2, "incomplete", 1),
        (1, "spring.csv", 4, "header", 1),
        (1, "spring.csv", 5, "duplicate", 2),
        (1, "spring.csv", 10, "incomplete", 1),
    ]
    assert collect_rows(spring.quarantine.read()) == collect_rows(spring.invalid.read())
    assert august.invalid.read().isEmpty()
    assert collect_as_text(
        august.quarantine.read(), *lineage_columns, "order_date"
    ) == [
        (2, "august.csv", 3, "unplaceable", 1, "08/02/19 12:00"),
        (2, "august.csv", 4, "malformed", 1, None),
    ]


@pytest.mark.parametrize("name, files_loaded", [("spring.csv", 0), ("renamed.csv", 1)])
def test_reloading_same_orders_is_idempotent(
    spark, spring, tmp_path, name, files_loaded
):
    warehouse = copy_warehouse(spring, tmp_path)
    report = load_csv_files(
        spark, [write_upload(tmp_path, name, SPRING_CSV)], warehouse.folder
    )
    assert (report.files.count(), report.facts.count()) == (files_loaded, 0)
    assert snapshot_tables(warehouse) == snapshot_tables(spring)


def test_load_resumed_at_each_stage_matches_uninterrupted_load(
    spring, august, tmp_path
):
    warehouse = copy_warehouse(spring, tmp_path)
    paths = [write_upload(tmp_path, "august.csv", AUGUST_CSV)]
    for table in ("landing", "cleaned", "normalized"):
        with stop_before_writing(table):
            load_csv_files(warehouse.spark, paths, warehouse.folder)
    for table in ("locations", "batch_facts", "facts", "cube", "loaded_files"):
        with stop_before_writing(table):
            load_cleaned(warehouse)

    assert load_cleaned(warehouse).count() == 2

    assert snapshot_tables(warehouse) == snapshot_tables(august)
    assert collect_rows(warehouse.quarantine.read()) == collect_rows(
        august.quarantine.read()
    )
    assert warehouse.loaded_files.read().count() == 2


def test_reset_restarts_key_sequences_and_allows_reloading_files(
    spark, spring, august, tmp_path
):
    warehouse = copy_warehouse(august, tmp_path)
    warehouse.reset()
    assert not any(snapshot_tables(warehouse).values())
    load_csv_files(
        spark, [write_upload(tmp_path, "spring.csv", SPRING_CSV)], warehouse.folder
    )
    assert snapshot_tables(warehouse) == snapshot_tables(spring)


def test_header_only_file_leaves_tables_empty(spark, warehouse, tmp_path):
    report = load_csv_files(
        spark, [write_upload(tmp_path, "none.csv", HEADER)], warehouse.folder
    )
    assert not report.cube_has_rows
    assert not any(snapshot_tables(warehouse).values())


def test_strict_load_rejects_entire_batch_on_malformed_row(spark, spring, tmp_path):
    warehouse = copy_warehouse(spring, tmp_path)
    paths = [write_upload(tmp_path, "august.csv", AUGUST_CSV)]
    with pytest.raises(LoadRefused, match="malformed.*204,Cable,1"):
        load_csv_files(spark, paths, warehouse.folder, LoadOptions(strict=True))
    assert snapshot_tables(warehouse) == snapshot_tables(spring)


def test_order_with_repaired_address_is_loaded(spark, spring, tmp_path):
    warehouse = copy_warehouse(spring, tmp_path)
    paths = [write_upload(tmp_path, "august.csv", AUGUST_CSV)]
    report = load_csv_files(
        spark, paths, warehouse.folder, LoadOptions(repair_addresses=True)
    )
    assert (203, "TX75001C2S1") in collect_as_text(
        report.facts, "order_id", "location_id"
    )
    assert collect_as_text(warehouse.quarantine.read(), "reason") == [("malformed",)]


def test_command_line(spark, spring, tmp_path, capsys):
    warehouse_dir = copy_warehouse(spring, tmp_path).folder

    def run(*args: str, status: int = 0) -> str:
        assert cli.main([warehouse_dir, *args]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    assert "1 files loaded, 2 facts added" in run(
        "load", write_upload(tmp_path, "august.csv", AUGUST_CSV)
    )
    assert "|unplaceable     |1 " in run("audit")
    assert "|5.00 " in run("slice", "--time", "MO2019020308", "--location", "TX")
    assert "1 Ash St" in run("members", "location", "--node", "TX", "--grain", "0")
    run("change-price", "adapter", "6")
    assert "product_not_found" in run("change-price", "tablet", "6", status=1)
    assert "PK_0006" in run("sql", "SELECT max(product_key) FROM products")
    assert "fact_" not in run("check")
    assert (
        spark.read.parquet(run("export").strip())
        .filter("month_id = 'MO2019020308'")
        .count()
        == 2
    )
    assert "/products/write=000001" in run("superseded")
    run("compact")
    assert "2 facts added by the batch" in run("resume")
    grand_total_query = "SELECT max(total_sales_sum) FROM cube"
    assert "|1301.15 " in run("sql", grand_total_query)
    assert "/landing/write=000001" in run("clear")
    assert "|0 " in run("sql", "SELECT count(*) FROM landing")
    run("reset")
    assert "|NULL " in run("sql", grand_total_query)
