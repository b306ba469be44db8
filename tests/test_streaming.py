"""Tests that streaming queries recover from crashes around a commit and handle out-of-order input."""

import shutil
import time
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyhouse.reports.views import ReportViews
from tallyhouse.sources.staging import InboxStaging
from tallyhouse.storage.table_store import Change
from tallyhouse.streaming.inbox import build_inbox_staging_writer
from tallyhouse.streaming.orders import (
    DistinctLines,
    ErrorRateMonitor,
    build_order_load_writer,
)
from tallyhouse.streaming.replay import Replay, split_into_batches, run_replay
from tallyhouse.streaming.revenue import WeeklyRevenue
from tallyhouse.streaming.sink import UpsertTable, catch_up
from tallyhouse.streaming.stock import OversellAlerts, StockBalance
from tallyhouse.workspace import FEED_SCHEMA, RUN_DATE, Workspace
from tests.support import make_df, rows_of, make_tables, write_folder

ROWS = {
    "regions": [(1, "north")],
    "resellers": [(1, "shop", 1)],
    "products": [(1, 10, "p", "1")],
    "production": [(n, 1, 2, "2024-01-01") for n in range(3)],
    "orders": [(n, f"n{n}", "2024-01-07", 1) for n in range(3)],
    "order_lines": [(n, n // 2, 1, 2, "0.0025") for n in range(6)],
}


@pytest.fixture(params=["before the commit", "after the commit"])
def crash(request, monkeypatch):
    """Return a function that runs a stream with a failure injected just before or after the table commit."""
    original_commit = Change.commit

    def failing_commit(txn, **state):
        if request.param == "after the commit":
            original_commit(txn, **state)
        raise InterruptedError

    def run_until_failure(writer):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Change, "commit", failing_commit)
            catch_up(writer)

    return run_until_failure


def replay_with_crash(crash, writer, *replays):
    for batch_index, run in enumerate((catch_up, crash, catch_up)):
        for replay in replays:
            replay.deliver(batch_index)
        run(writer)


def create_feed_replay(spark, tmp_path, deliveries):
    rows = [
        (
            f"{day}.csv",
            source_row,
            f"2025-01-0{day}",
            order_no,
            "2025-01-01",
            "1",
            None,
            "10",
            "1",
            "1",
        )
        for day, order_numbers in enumerate(deliveries, 1)
        for source_row, order_no in enumerate(order_numbers)
    ]
    return Replay(
        make_df(spark, rows, FEED_SCHEMA),
        F.dayofmonth("delivered_at"),
        str(tmp_path / "landing"),
    )


def test_batches_cover_all_rows_in_order_and_keep_ties_together(spark):
    values = [1, 2, 3, 3, 3, 3, 3, 4, 2**62, 2**62 + 1]
    batches = [
        rows_of(batch)
        for batch in split_into_batches(
            make_df(spark, [(v,) for v in values], "v bigint"), F.col("v")
        )
    ]
    assert [value for batch in batches for value, in batch] == values
    assert sum((3,) in batch for batch in batches) == 1


def test_stock_balance_recovers_from_crash(spark, tmp_path, crash):
    tables = make_tables(spark, **ROWS)
    balance = StockBalance(spark, str(tmp_path / "stock"))
    production = Replay(
        tables["production"], F.col("production_id"), str(tmp_path / "lots")
    )
    lines = Replay(tables["order_lines"], F.col("line_key"), str(tmp_path / "lines"))
    replay_with_crash(
        crash,
        balance.writer(production.stream, lines.stream, tables["products"]),
        production,
        lines,
    )
    assert rows_of(balance.read()) == [(10, 6, 12, -6, 9)]


def test_oversell_alerts_recover_from_crash(spark, tmp_path, crash):
    tables = make_tables(spark, **ROWS)
    alerts = OversellAlerts(spark, str(tmp_path / "alerts"))
    lines = Replay(tables["order_lines"], F.col("line_key"), str(tmp_path / "lines"))
    replay_with_crash(
        crash,
        alerts.writer(lines.stream, tables["products"], tables["production"]),
        lines,
    )
    assert rows_of(alerts.read()) == [(10, 3, -2)]


def test_line_deduplication_recovers_from_crash(spark, tmp_path, crash):
    lines = DistinctLines(spark, str(tmp_path / "lines"))
    feed = create_feed_replay(spark, tmp_path, ["aAb", "bcd", "ace"])
    replay_with_crash(crash, lines.writer(feed.stream, RUN_DATE), feed)
    assert rows_of(lines.read().select("order_no")) == [
        (order_no,) for order_no in "abcde"
    ]


def test_error_rate_monitor_recovers_from_crash(spark, tmp_path, crash):
    monitor = ErrorRateMonitor(spark, str(tmp_path / "rate"))
    feed = create_feed_replay(spark, tmp_path, ["a b", " c ", "de"])
    replay_with_crash(crash, monitor.writer(feed.stream, RUN_DATE), feed)
    assert rows_of(monitor.read()) == [
        (date(2024, 12, day), 8, 3, 3 / 8) for day in (9, 16, 23, 30)
    ]


def test_missing_checkpoint_raises_instead_of_skipping_batches(spark, tmp_path):
    feed = create_feed_replay(spark, tmp_path, ["a", "b", "c"])
    feed.deliver(0)
    catch_up(
        ErrorRateMonitor(spark, str(tmp_path / "rate")).writer(feed.stream, RUN_DATE)
    )
    copy_dir = shutil.copytree(
        tmp_path / "rate",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("checkpoint"),
    )
    feed.deliver(1)
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        catch_up(ErrorRateMonitor(spark, str(copy_dir)).writer(feed.stream, RUN_DATE))


def test_order_load_recovers_from_crash(spark, tmp_path, crash):
    data_dir = write_folder(
        tmp_path / "data",
        {f"wh_{name}": ROWS[name] for name in ("resellers", "products")},
    )
    warehouse = Workspace(spark, data_dir, str(tmp_path)).warehouse()
    ReportViews(warehouse).create()
    feed = create_feed_replay(spark, tmp_path, ["ab", "bc", "cd"])
    replay_with_crash(
        crash,
        build_order_load_writer(
            feed.stream, warehouse, str(tmp_path / "log"), RUN_DATE
        ),
        feed,
    )
    assert rows_of(spark.sql("SELECT stock FROM v_stock")) == [(-4,)]
    assert rows_of(warehouse["orders"].select("order_key", "order_no")) == list(
        enumerate("abcd", 1)
    )
    assert rows_of(warehouse["order_lines"].select("line_key", "order_key")) == [
        (key, key) for key in range(1, 5)
    ]
    rejected_df = warehouse["rejected_rows"].select("source", "reason")
    assert rows_of(rejected_df) == [
        ("2.csv", "already_loaded"),
        ("3.csv", "already_loaded"),
    ]


def test_inbox_staging_recovers_from_crash(spark, tmp_path, crash):
    inbox = tmp_path / "inbox"
    staging = InboxStaging(spark, str(tmp_path / "staging"))
    inbox.mkdir()
    writer = build_inbox_staging_writer(str(inbox), staging)
    (inbox / "a.csv").write_text("cmd,date,revendeur,produit,qte,pu\nfirst")
    crash(writer)
    (inbox / "b.csv").touch()
    catch_up(writer)
    assert rows_of(staging.store.read("deliveries").select("file_name")) == [
        ("a.csv",),
        ("b.csv",),
    ]
    assert rows_of(staging.store.read("staged_rows").select("order_no")) == [("first",)]


def test_running_inbox_stream_ingests_overwritten_file(spark, tmp_path):
    inbox = tmp_path / "inbox"
    staging = InboxStaging(spark, str(tmp_path / "staging"))
    inbox.mkdir()
    query = (
        build_inbox_staging_writer(str(inbox), staging)
        .trigger(processingTime="200 milliseconds")
        .start()
    )
    try:
        for version, order_no in enumerate(("first", "second"), start=1):
            (tmp_path / "draft").write_text(
                f"cmd,date,revendeur,produit,qte,pu\n{order_no}"
            )
            (tmp_path / "draft").replace(inbox / "week.csv")
            deadline = time.monotonic() + 120
            while (
                staging.store.head().version < version and time.monotonic() < deadline
            ):
                query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(staging.store.read("staged_rows").select("order_no")) == [
        ("first",),
        ("second",),
    ]


def test_upsert_table_keeps_latest_rows_after_compaction(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path / "table"),
        "key string, count bigint",
        "key",
        compact_after=2,
    )
    df = make_df(spark, list(enumerate("abacad")), "place bigint, key string")
    replay = Replay(df, F.col("place"), str(tmp_path / "landing"))
    run_replay(table.writer(replay.stream.groupBy("key").count()), replay)
    assert rows_of(table.read()) == [("a", 3), ("b", 1), ("c", 1), ("d", 1)]
    assert spark.read.parquet(*table.read().inputFiles()).count() == 4


def test_weekly_revenue_joins_lines_to_late_arriving_orders(spark, tmp_path, crash):
    tables = make_tables(spark, **ROWS)
    revenue = WeeklyRevenue(spark, str(tmp_path / "revenue"))
    orders = Replay(tables["orders"], -F.col("order_key"), str(tmp_path / "orders"))
    lines = Replay(tables["order_lines"], F.col("line_key"), str(tmp_path / "lines"))
    replay_with_crash(
        crash, revenue.writer(orders.stream, lines.stream, tables), orders, lines
    )
    ((*keys_and_counts, amount),) = rows_of(revenue.read())
    assert (*keys_and_counts, str(amount)) == (1, date(2024, 1, 1), 6, 12, "0.03")
