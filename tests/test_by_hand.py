"""Tests for jobs on a small synthetic dataset, with expected results calculated by hand rather than by code."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.jobs import discover_jobs
from tallyhouse.models.demand import fit_elasticities
from tallyhouse.reports.summaries import StockSummary
from tallyhouse.storage.audit_log import AuditLog
from tallyhouse.warehouse.audits import integrity_violations
from tallyhouse.warehouse.versions import ResellerHistory
from tallyhouse.workspace import Workspace
from tests.support import rows_of, make_tables, write_folder

JOBS = discover_jobs()
HEADER = "cmd,date,revendeur,produit,qté,pu"

# Stock balances: 10, 6, -3, 3 for product 10 and -1, -6, -3 for product 30. Only order d's first two feed lines load.
INPUT_TABLES = {
    "wh_regions": [(1, "nord"), (2, "sud")],
    "wh_resellers": [(1, "alpha", 1), (3, "gamma", 2)],
    "wh_products": [(1, 10, "vis", "2"), (2, 30, "clou", "1")],
    "wh_production": [
        (1, 1, 10, "2024-01-10"),
        (2, 1, 6, "2024-12-10"),
        (4, 2, 3, "2024-11-05"),
    ],
    "wh_orders": [
        (1, "a", "2024-10-01", 1),
        (2, "b", "2024-12-02", 1),
        (3, "c", "2024-11-01", 3),
    ],
    "wh_order_lines": [
        (1, 1, 1, 4, "5"),
        (2, 2, 1, 9, "1.5"),
        (3, 3, 2, 5, "0.5"),
        (4, 1, 2, 1, "1"),
    ],
    "src_regions": [(1, "Nord"), (2, "Midi")],
    "src_resellers": [(1, "Alpha", 1), (2, "Beta", 2)],
    "src_products": [
        (10, "Vis", 2.0),
        (20, " ", 1.0),
        (30, "Clou", -1.0),
        (40, "Écrou", 3.0),
    ],
    "src_production": [
        (1, 10, 10, "2024-01-10"),
        (2, 10, 6, "2024-12-10"),
        (4, 30, 3, "2024-11-05"),
        (5, 30, 2, "2024-12-20"),
    ],
    "order_feed": [
        ("f1", 1, "2025-01-06", "A", "2024-10-01", "1", "1", "10", "4", "5"),
        ("f1", 2, "2025-01-06", "a", "2024-10-01", "1", None, "30", "2", "1"),
        ("f1", 3, "2025-01-06", "b", "2024-12-02", "1", "2", "30", "1.5", "3"),
        ("f1", 4, "2025-01-06", "d", "2024-12-27", "1", None, "10", "5", "4"),
        ("f1", 5, "2025-01-06", "d", "2024-12-28", "3", None, "40", "1", "6.005"),
        ("f1", 6, "2025-01-06", "d", "2024-12-27", "1", None, "99", "1", "1"),
        ("f2", 1, "2025-01-27", "e", "2025-01-20", "2", None, "10", "1", "1"),
        ("f2", 2, "2025-01-27", "e", "2025-01-20", "1", None, "10", "-1", "1"),
        ("f2", 3, "2025-01-27", "c", "2025-01-20", "2", None, "99", "1", "1"),
    ],
    "inbox_files": [
        (
            "semicolons.csv",
            "2025-12-01",
            f"{HEADER}\ns,2025-03-01,1,10,".replace(",", ";").encode() + b"2,5;1,25",
        ),
        (
            "windows.csv",
            "2025-12-02",
            f"{HEADER}\n€,2025-03-01,1,10,4,1\na,2025-03-01,1,10,4,1".encode("cp1252"),
        ),
        ("z.csv", "2025-12-03", HEADER.encode("cp1252") + b"\n\x81"),
        ("again.txt", "2025-12-04", HEADER.encode("cp1252") + b"\n\x81"),
    ],
}

# Rows are comma-separated, and "-" represents null.
EXPECTED = {
    "daily_stock_ledger": "10 2024-01-10 10 0 10, 10 2024-10-01 0 4 6, 10 2024-12-02 0 9 -3, 10 2024-12-10 6 0 3, "
    "30 2024-10-01 0 1 -1, 30 2024-11-01 0 5 -6, 30 2024-11-05 3 0 -3",
    "negative_stock_spells": "10 2024-12-02 2024-12-10 -3, 30 2024-10-01 - -6",
    "stock_cover": "10 3 13 21 1, 30 -3 6 0 5",
    "stock_ageing": "10 0-30 3 6",
    "unknown_reference_worklist": "product_id 99 1 1 1 2025-01-06 False, reseller_id 2 1 1 1 2025-01-27 True",
    "partly_loaded_orders": "d 2 1 1 26.01",
    "dropped_late_lines": "f1 1 a replay, f1 2 a amended, f1 3 b added, f2 3 c added",
    "reseller_feed_quality": "1 2 6 1 1 35, 2 1 2 0 - 7, 3 1 1 0 0 9",
    "missed_weekly_deliveries": "1 2025-01-13 2 False, 3 2025-01-13 3 True",
    "revenue_rollup": "1 2024-10 5 21 1, 1 2024-12 9 13.5 1, 1 all 14 34.5 2, 2 2024-11 5 2.5 1, 2 all 5 2.5 1, "
    "all 2024-10 5 21 1, all 2024-11 5 2.5 1, all 2024-12 9 13.5 1, all all 19 37 3",
    "revenue_growth": "1 2024-10-01 21 - - 21 -, 1 2024-11-01 0 21 - 21 -, 1 2024-12-01 13.5 0 - 34.5 -, "
    "2 2024-10-01 0 - - 0 -, 2 2024-11-01 2.5 0 - 2.5 -, 2 2024-12-01 0 2.5 - 2.5 -",
    "top_products_by_region": "1 1 10 33.5 13, 1 2 30 1 1, 2 1 30 2.5 5",
    "product_margin_abc": "10 33.5 7.5 1 1 A, 30 3.5 -2.5 1 2 B",
    "reseller_retention": "2024-10-01 0 1 1 1, 2024-10-01 2 1 1 1, 2024-11-01 0 1 1 1",
    "stock_restatement": "10 3 0 5 -2, 30 -3 2 0 -1, 40 0 0 1 -1",
    "shortage_changes": "10 vis 3 -2 new, 30 clou -3 -1 eased, 40 écrou 0 -1 new",
    "retry_skipped_master_rows": "products 20 missing_value, resellers 2 kept",
    "source_warehouse_drift": "products 20 never_loaded -, products 30 changed unit_cost, regions 2 changed name, "
    "resellers 2 never_loaded -, resellers 3 deleted -",
    "order_header_conflicts": "d 2 2 2 2024-12-28 3 1",
    "master_key_dedup": "10 vis 2 source 1, 30 clou 1 warehouse 0, 40 écrou 3 source 0",
    "run_summary": "order_feed 9 7 2 0 2, production 1 0 1 0 1, products 1 0 1 0 1, "
    "regions 0 0 0 0 0, resellers 0 0 0 0 0",
    "duplicate_files": "again.txt z.csv 35",
    "shared_live_views": "after v_chiffre_affaires_par_region 2 63.01, after v_cmds_par_region 5 25, "
    "after v_stock 3 -4, before v_chiffre_affaires_par_region 2 37, before v_cmds_par_region 3 19, before v_stock 2 0",
}


@pytest.fixture(scope="module")
def business(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("business"), INPUT_TABLES)


def format_rows(result) -> str:
    def format_value(value) -> str:
        return (
            "-"
            if value is None
            else (
                f"{float(value):g}"
                if isinstance(value, Decimal | float)
                else str(value)
            )
        )

    return ", ".join(" ".join(map(format_value, row)) for row in rows_of(result))


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected(spark, business, name):
    assert format_rows(JOBS[name](spark, business)) == EXPECTED[name]


@pytest.mark.parametrize(
    ("name", "event", "expected"),
    [
        (
            "load_order_headers",
            "conflicting_order_header",
            "orders order d has 2 headers; its lines attach to key 5",
        ),
        ("master_key_dedup", "duplicate_key", "products id 10 of the warehouse list"),
        ("run_summary", "rejected", "order_feed 7 rows"),
    ],
)
def test_job_writes_audit_log_event(spark, business, tmp_path, name, event, expected):
    JOBS[name](spark, business, str(tmp_path))
    events = (
        AuditLog(spark, str(tmp_path / "log"), datetime.now())
        .read()
        .filter("message != '0 rows'")
    )
    assert (
        format_rows(events.filter(events.event == event).select("source", "message"))
        == expected
    )


def test_month_end_stock_value(spark, business):
    recent = JOBS["month_end_stock_value"](spark, business).filter(
        "month_end > '2024-11-01'"
    )
    assert (
        format_rows(recent)
        == "10 2024-11-30 6 12, 10 2024-12-31 3 6, 30 2024-11-30 -3 0, 30 2024-12-31 -3 0"
    )


def test_price_elasticity(spark):
    # Quantity is 16 / price^2; the last line is an outlier that simulates a data entry error.
    lines = [
        (n, n, 1, 16 // price**2, str(price)) for n, price in enumerate([1, 2, 4] * 10)
    ] + [(99, 0, 1, 5, "200")]
    (fitted,) = rows_of(
        fit_elasticities(
            make_tables(spark, products=INPUT_TABLES["wh_products"], order_lines=lines)
        )
    )
    assert fitted == pytest.approx((10, 30, -2, math.log(16)))


def test_integrity_audit(spark):
    invalid_rows = {
        "regions": [(9, "x" * 51)],
        "resellers": [(8, "lost", 7), (9, "lost", 7)],
        "products": [(9, 90, "gift", "-1")],
        "production": [(9, 7, -1, "2024-01-01")],
        "orders": [(9, "a", "2024-01-01", 7)],
        "order_lines": [(7, 1, 1, 4, "5"), (8, 1, 1, 4, "5"), (9, 7, 7, 1, "1")],
    }
    tables = make_tables(
        spark,
        **{
            name: INPUT_TABLES[f"wh_{name}"] + rows
            for name, rows in invalid_rows.items()
        },
    )
    assert format_rows(integrity_violations(tables)) == (
        "line_without_order 1, line_without_product 1, negative_value 2, order_without_lines 1, "
        "order_without_reseller 1, production_without_product 1, repeated_line 2, reseller_without_region 2, "
        "shared_order_number 2, text_too_long 1"
    )


def test_rejected_files_are_quarantined_and_reprocessed_idempotently(
    spark, business, tmp_path
):
    JOBS["inbox_file_verdicts"](spark, business, str(tmp_path))
    quarantine = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "file_name", "problem"
    )
    assert format_rows(quarantine) == (
        "semicolons.csv a record has more fields than the header, windows.csv not UTF-8 text, z.csv not UTF-8 text"
    )
    for _ in range(2):
        assert format_rows(
            JOBS["reprocess_quarantined_files"](spark, business, str(tmp_path))
        ) == (
            "semicolons.csv utf-8 semicolon 1 1 3, windows.csv windows-1252 comma 2 1 4, z.csv - - - 0 0"
        )
    warehouse = Workspace(spark, business, str(tmp_path)).warehouse()
    new_lines = (
        warehouse["orders"]
        .join(warehouse["order_lines"], "order_key")
        .filter("line_key > 4")
    )
    assert (
        format_rows(new_lines.select("order_no", "quantity", "unit_price"))
        == "s 3 1.25, € 4 1"
    )
    rejects = warehouse["rejected_rows"].select("source", "source_row", "reason")
    assert format_rows(rejects) == "windows.csv 2 already_loaded"


def test_amendments_replace_lines_idempotently_and_update_summary(
    spark, business, tmp_path
):
    warehouse = Workspace(spark, business, str(tmp_path)).warehouse()
    summary = StockSummary(warehouse, str(tmp_path / "summary")).refresh()
    amended = JOBS["apply_order_amendments"](spark, business, str(tmp_path))
    assert (
        format_rows(amended)
        == "a 10 unchanged 4 1 4 20, a 30 replaced 1 1 2 2, b 30 added 0 1 2 6"
    )
    assert (
        format_rows(warehouse["order_lines"].filter("line_key > 3"))
        == "5 1 2 2 1, 6 2 2 2 3"
    )
    assert format_rows(warehouse["replaced_lines"]) == "4 1 2 1 1 2"
    assert (
        format_rows(warehouse["rejected_rows"].select("source", "source_row", "reason"))
        == "f2 3 unknown_reference"
    )
    assert format_rows(summary.refresh().read()) == "1 16 13, 2 3 9"
    rerun = JOBS["apply_order_amendments"](spark, business, str(tmp_path))
    assert (
        format_rows(rerun.select("action").distinct()) == "unchanged"
        and warehouse.store.head().version == 2
    )


def test_reseller_history_adds_scd2_version_per_change(spark, business, tmp_path):
    initial_versions = (
        "1 1 alpha 1 - -, 2 1 beta 2 2025-12-31 -, 3 1 gamma 2 - 2025-12-31"
    )
    assert [
        format_rows(JOBS["reseller_versions"](spark, business, str(tmp_path)))
        for _ in range(2)
    ] == [initial_versions] * 2
    updates = {"src_resellers": [(1, "Alpha", 2), (2, "B", 7), (3, "Gamma", 2)]}
    updated_dir = write_folder(tmp_path / "later", INPUT_TABLES | updates)
    assert format_rows(
        JOBS["reseller_versions"](spark, updated_dir, str(tmp_path), date(2026, 2, 1))
    ) == (
        "1 1 alpha 1 - 2026-02-01, 1 2 alpha 2 2026-02-01 -, 2 1 beta 2 2025-12-31 -, "
        "3 1 gamma 2 - 2025-12-31, 3 2 gamma 2 2026-02-01 -"
    )
    quarantine = ResellerHistory(spark, str(tmp_path / "reseller_history")).store.read(
        "quarantine"
    )
    assert format_rows(quarantine) == "2 b 7 unknown_reference region_id"
