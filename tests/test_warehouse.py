"""Tests for idempotent loads and merges, relational database loads and compaction."""

import pytest
from tallyhouse.reports.summaries import RevenueSummary
from tallyhouse.warehouse import compaction, jobs
from tallyhouse.warehouse.compaction import (
    DATED_TABLES,
    compact_by_month,
    monthly_files,
)
from tallyhouse.warehouse.tables import SCHEMAS, Warehouse
from tallyhouse.workspace import Workspace
from tests.support import make_df, rows_of


def test_master_load_is_idempotent_and_preserves_watermarks(spark, small_dir, tmp_path):
    first, second = (
        rows_of(jobs.load_master_data(spark, small_dir, str(tmp_path)))
        for _ in range(2)
    )
    assert all(loaded > 0 for _, loaded, *_ in first)
    assert second == [
        (name, 0, row_count, watermark, watermark)
        for name, _, row_count, _, watermark in first
    ]


def test_product_upsert_is_idempotent(spark, odd_dir, tmp_path):
    first, second = (
        rows_of(jobs.product_upsert(spark, odd_dir, str(tmp_path))) for _ in range(2)
    )
    assert {row[-1] for row in first} == {"inserted", "updated", "unchanged"}
    assert second == [(*row[:-1], "unchanged") for row in first]
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert rows_of(warehouse["products"]) == [row[:-1] for row in first]
    inserted_df = warehouse.added(warehouse.store.commit_at(1))["products"]
    assert rows_of(inserted_df) == [row[:-1] for row in first if row[-1] == "inserted"]
    assert warehouse.store.head().state["last_load"] > 1
    assert (7000002, "missing_value") in rows_of(
        warehouse["rejected_rows"].select("source_row", "reason")
    )


def test_summary_merge_matches_full_refresh_and_is_idempotent(spark, odd_dir, tmp_path):
    merged = rows_of(jobs.revenue_summary_merge(spark, odd_dir, str(tmp_path)))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    refreshed, rebuilt = (
        RevenueSummary(warehouse, str(tmp_path / name)).refresh()
        for name in ("revenue_summary", "new")
    )
    assert rows_of(refreshed.read()) == merged
    assert rows_of(rebuilt.read().drop("action")) == [row[:-1] for row in merged]


def test_database_load_row_counts_reconcile(spark, odd_dir, tmp_path):
    load_stats = jobs.database_warehouse_load(spark, odd_dir, str(tmp_path)).collect()
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert sum(stats.refused for stats in load_stats) > 0
    for stats in load_stats:
        assert stats.inserted + stats.refused == warehouse[stats.table_name].count()
        assert stats.rows_after == stats.inserted > 0


def test_compaction_preserves_rows_and_rewrites_only_months_with_new_data(
    spark, odd_dir, tmp_path, monkeypatch
):
    warehouse = Workspace(spark, odd_dir, str(tmp_path)).warehouse()
    rows_before = [rows_of(warehouse[table]) for table in DATED_TABLES]
    initial_commit = warehouse.store.head()
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="nothing was replaced"
    ):
        patch.setattr(compaction, "_checksum", lambda df: object())
        compact_by_month(warehouse)
    assert warehouse.store.head() == initial_commit

    assert (compact_by_month(warehouse), compact_by_month(warehouse)) == (
        list(DATED_TABLES),
        [],
    )
    assert [rows_of(warehouse[table]) for table in DATED_TABLES] == rows_before
    assert rows_of(
        monthly_files(warehouse, "order_lines").select("files").distinct()
    ) == [(1,)]

    files_before = set(warehouse["production"].inputFiles())
    txn = warehouse.store.begin()
    appended_df = txn.append(
        "production",
        make_df(spark, [(10**9, 1, 5, "2024-03-04")], SCHEMAS["production"]),
    )
    txn.commit()
    assert compact_by_month(warehouse) == ["production"]
    assert len(files_before ^ set(warehouse["production"].inputFiles())) == 2
    assert rows_of(warehouse.added(initial_commit)["production"]) == rows_of(
        appended_df
    )
