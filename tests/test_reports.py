"""Tests for report periods, sort order, exports, views and the order history."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import ParseException

from tallyhouse.reports.export import export_report, read_exports
from tallyhouse.reports.history import OrderHistory
from tallyhouse.reports.periods import Period
from tallyhouse.reports.publish import publish
from tallyhouse.reports.regions import (
    period_revenue,
    regional_orders,
    regional_quantities,
    regional_revenue,
)
from tallyhouse.reports.stock import stock_levels
from tallyhouse.reports.views import ReportViews
from tallyhouse.sources.master import read_master
from tallyhouse.warehouse.merging import merge_products
from tallyhouse.warehouse.shared_views import REPORT_VIEWS
from tallyhouse.warehouse.tables import SCHEMAS, Warehouse
from tallyhouse.workspace import Workspace
from tests.support import as_tuples, make_df, rows_of, make_tables

FIXED_TIMESTAMP = datetime(2025, 1, 2, 3, 4)
ROWS = {
    "regions": [(1, "zeta"), (2, "île"), (3, "Ile"), (4, "alpha"), (5, "unused")],
    "resellers": [(region, "shop", region) for region in range(1, 5)],
    "products": [(1, 20, "b", "1"), (2, 10, "a", "1")],
    "orders": [
        (1, "n1", "2024-01-31", 1),
        (2, "n2", "2024-02-01", 2),
        (3, "n2", "2024-02-29", 3),
        (4, "n4", "2024-03-01", 4),
    ],
    "order_lines": [(key, key, 1, 1, "0.0025") for key in range(1, 5)],
}


def test_period_labels_and_bounds_validation():
    assert Period("2024-9-30", date(2024, 3, 1)).label == "2024-03-01_2024-09-30"
    assert Period(start="2024-10-01").label == "sup_2024-10-01"
    assert Period("", "2023-06-30").label == "inf_2023-06-30"
    for bounds in [(), ("", ""), ("2024-02-30",), ("2024-01-01", "soon")]:
        with pytest.raises(ValueError):
            Period(*bounds)


def test_stock_levels_rejects_invalid_date_and_sorts_output(spark):
    tables = make_tables(spark, **ROWS)
    with pytest.raises(ValueError):
        stock_levels(tables, "2024-02-30")
    assert as_tuples(stock_levels(tables, "2024-02-29")) == [
        (10, "a", 0, 0, 0),
        (20, "b", 0, 3, -3),
    ]
    assert as_tuples(stock_levels(tables, "2024-03-01")) == as_tuples(
        stock_levels(tables)
    )


def test_name_sorting_and_grouping_ignore_case_and_accents(spark):
    tables = make_tables(spark, **ROWS)
    assert [row[0] for row in as_tuples(regional_revenue(regional_orders(tables)))] == [
        4,
        2,
        3,
        1,
    ]
    assert as_tuples(regional_quantities(tables)) == [
        ("alpha", 20, "b", 1),
        ("Ile", 20, "b", 2),
        ("zeta", 20, "b", 1),
    ]
    (february,) = period_revenue(
        regional_orders(tables), [Period("2024-02-01", "2024-02-29")]
    ).collect()
    assert (february.region_name, str(february.revenue), february.order_count) == (
        "Ile",
        "0.01",
        1,
    )


def test_export_format(spark, tmp_path):
    schema = "n int, name string, sum decimal(18,4), share double"
    report_df = make_df(
        spark, [(1, " v1.2 ", "-1234.5", 0.25), (2, 'a;"b"', "0", None)], schema
    )
    path = Path(
        export_report(report_df.coalesce(1), str(tmp_path), "any", FIXED_TIMESTAMP)
    )
    assert path.name == "any_2025-01-02_03-04"
    assert [file.read_bytes() for file in path.glob("*.csv")] == [
        b'\xef\xbb\xbfn;name;sum;share\n1; v1.2 ;-1234,5000;0,25\n2;"a;""b""";0,0000;\n'
    ]


def test_empty_export_writes_header_and_does_not_overwrite(spark, tmp_path):
    paths = [
        export_report(
            make_df(spark, [], "n int"),
            str(tmp_path),
            "none",
            FIXED_TIMESTAMP,
            ["numéro"],
        )
        for _ in range(2)
    ]
    assert [Path(path).name for path in paths] == [
        "none_2025-01-02_03-04",
        "none_2025-01-02_03-04_2",
    ]
    assert [
        file.read_text(encoding="utf-8-sig") for file in tmp_path.glob("*/*.csv")
    ] == ["numéro\n"] * 2
    assert read_exports(spark, paths).isEmpty()


@pytest.mark.usefixtures("cluster_like")
def test_export_preserves_row_order_across_files(spark, tmp_path):
    report_df = make_df(
        spark, [(n, "a\nb") for n in range(300, 0, -1)], "n int, name string"
    ).orderBy("n")
    path = export_report(
        report_df, str(tmp_path), "long", FIXED_TIMESTAMP, rows_per_file=20
    )
    assert len(list(Path(path).glob("*.csv"))) >= 15
    assert rows_of(read_exports(spark, [path]).drop("export_name")) == [
        (n, f'{n};"a\nb"') for n in range(1, 301)
    ]


def test_views_reflect_new_commits_and_accept_only_queries(spark, empty_dir, tmp_path):
    warehouse = Workspace(spark, empty_dir, str(tmp_path)).warehouse()
    views = ReportViews(warehouse).create()
    assert views.read("v_stock").isEmpty()
    txn = warehouse.store.begin()
    txn.append("products", make_df(spark, ROWS["products"], SCHEMAS["products"]))
    txn.commit()
    query = "SELECT product_key FROM v_stock JOIN wh_products USING (product_id) WHERE product_id > :lowest -- why"
    assert as_tuples(views.select(query, {"lowest": 10})) == [(1,)]
    with pytest.raises(LookupError, match="v_profit"):
        views.read("v_profit")
    with pytest.raises(ParseException):
        views.select("DROP VIEW v_stock")


def test_views_match_reports_in_another_session(spark, odd_dir, tmp_path):
    warehouse = Workspace(spark, odd_dir, str(tmp_path / "it's, odd")).warehouse()
    ReportViews(warehouse).create()
    # Temporary views with the same names must not stop the shared views from being refreshed.
    ReportViews(make_tables(spark)).create()
    other_session = spark.newSession()
    count_before = other_session.table("v_stock").count()
    merge_products(
        warehouse,
        read_master(Workspace(spark, odd_dir).source, "products"),
        FIXED_TIMESTAMP.date(),
    )
    assert count_before < warehouse["products"].count()
    reports = (
        stock_levels(warehouse),
        regional_quantities(warehouse),
        regional_revenue(regional_orders(warehouse)),
    )
    for name, report_df in zip(REPORT_VIEWS, reports, strict=True):
        view_df = other_session.sql(f"SELECT * FROM {name}")
        assert view_df.dtypes == report_df.dtypes and as_tuples(view_df) == as_tuples(
            report_df
        )


def test_views_track_only_their_warehouse_and_drop_stale_backing_tables(
    spark, tmp_path
):
    published, unpublished = (
        Warehouse(spark, str(tmp_path / name)).create() for name in "ab"
    )
    views = ReportViews(published).create()
    for warehouse in (*[published] * 4, unpublished):
        txn = warehouse.store.begin()
        txn.append(
            "regions", make_df(spark, [(txn.base.version, "r")], SCHEMAS["regions"])
        )
        assert spark.table("wh_regions").count() == published["regions"].count()
        txn.commit()
    assert (
        spark.table("wh_regions").count() == 4
        and spark.sql("SHOW TABLES LIKE 'files_of_*'").count() == 2
    )
    spark.sql("DROP VIEW v_cmds_par_region")
    with pytest.raises(LookupError, match="v_cmds_par_region"):
        views.select("SELECT 1")


def test_publish_failure_is_logged(spark, tmp_path, log):
    (tmp_path / "taken").touch()
    with pytest.raises(Exception, match="taken"):
        publish(make_tables(spark, **ROWS), str(tmp_path / "taken"), log)
    log.flush()
    assert rows_of(log.read().select("event")) == [
        ("negative_stock",),
        ("publish_failed",),
    ]


def test_history_reads_and_overwrites_only_selected_month_partitions(spark, tmp_path):
    history = OrderHistory(spark, str(tmp_path))
    history.write(make_tables(spark, **ROWS))
    january_files = history.read("2024-01").inputFiles()
    updated_rows = ROWS | {"order_lines": [(9, 1, 1, 1, "1"), (8, 2, 1, 1, "1")]}
    history.write(make_tables(spark, **updated_rows), ["2024-02", "2024-03"])
    assert rows_of(history.read().select("line_key")) == [(1,), (8,)]
    assert (
        history.read("2024-01").inputFiles() == january_files
        and len(january_files) == 1
    )
