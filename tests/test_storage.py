"""Tests for the table store, scratch space and the audit log."""

import shutil
import tempfile
from datetime import date, datetime
from types import SimpleNamespace

import pytest

from tallyhouse.session import run_concurrently
from tallyhouse.storage import files
from tallyhouse.storage.audit_log import AuditLog
from tallyhouse.storage.scratch import (
    materialize,
    materialize_and_clean_up,
    scratch_folder,
    short_lived_scratch,
)
from tallyhouse.storage.table_store import TableStore
from tests.support import make_df, rows_of

SCHEMA = "name string, size bigint"


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"), {"left": SCHEMA, "right": SCHEMA})


def test_commit_is_atomic_across_tables(spark, store):
    txn = store.begin()
    txn.append("left", make_df(spark, [("a", 1)], SCHEMA))
    txn.append("right", make_df(spark, [("b", 2)], SCHEMA))
    assert rows_of(store.read("left")) == [] and rows_of(txn.read("left")) == [("a", 1)]
    txn.commit(cursor=7)
    assert (rows_of(store.read("left")), rows_of(store.read("right"))) == (
        [("a", 1)],
        [("b", 2)],
    )
    assert store.head().state == {"cursor": 7}


def test_uncommitted_writes_are_invisible_and_old_versions_stay_readable(spark, store):
    store.begin().append("left", make_df(spark, [("lost", 0)], SCHEMA))
    commits = []
    for name in "ab":
        txn = store.begin()
        txn.append("left", make_df(spark, [(name, 1)], SCHEMA))
        commits.append(txn.commit())
    assert rows_of(store.read("left")) == [("a", 1), ("b", 1)]
    assert rows_of(store.read("left", at=store.commit_at(1))) == [("a", 1)]
    assert rows_of(store.read("left", since=commits[0])) == [("b", 1)]


def test_compaction_limits_folder_count_without_affecting_incremental_reads(
    spark, store
):
    for size in range(8):
        txn = store.begin()
        txn.merge_folders("left", lambda df: df.coalesce(1), fan_in=2)
        txn.append("left", make_df(spark, [("a", size)], SCHEMA))
        txn.commit()
    assert len(store.head().folders["left"]) <= 5
    assert rows_of(store.read("left")) == [("a", size) for size in range(8)]
    assert rows_of(store.read("left", since=store.commit_at(3))) == [
        ("a", size) for size in range(3, 8)
    ]


def test_head_returns_latest_commit(store):
    for version in range(20):
        assert store.head().version == version
        store.begin().commit()


def test_concurrent_commit_is_rejected(store):
    first_txn = store.begin()
    second_txn = store.begin()
    first_txn.commit()
    with pytest.raises(FileExistsError):
        second_txn.commit()


def test_copied_store_reads_from_new_location(spark, store, tmp_path):
    txn = store.begin()
    txn.append("left", make_df(spark, [("a", 1)], SCHEMA))
    txn.commit()
    copied_df = TableStore(
        spark, str(shutil.copytree(store.root, tmp_path / "copy")), store.schemas
    ).read("left")
    assert rows_of(copied_df) == [("a", 1)] and all(
        "/copy/" in path for path in copied_df.inputFiles()
    )


def test_materialize_writes_to_shared_directory(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or tempfile.gettempdir()
    assert all(
        shared_dir.removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_short_lived_scratch_deletes_only_files_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        scoped_df = run_concurrently(
            spark, {"rows": lambda: materialize(spark.range(3))}
        )["rows"]
        assert scoped_df.count() == 3
    assert not any(files.exists(spark, path) for path in scoped_df.inputFiles())
    assert outer_df.count() == materialize(spark.range(3)).count() == 3


def test_materialize_and_clean_up_deletes_intermediate_results(spark):
    intermediates = []
    result_df = materialize_and_clean_up(
        spark,
        lambda: intermediates.append(materialize(spark.range(3)))
        or intermediates[0].distinct(),
    )
    assert result_df.count() == 3 and not any(
        files.exists(spark, path) for path in intermediates[0].inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, getLocalProperty=lambda key: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "step")


def test_audit_log_appends_to_date_partitions_and_preserves_special_characters(
    spark, tmp_path
):
    log_dir, special_chars = str(tmp_path / "log"), ' #a;"b"\nc\\ '
    for day in (1, 1, 2):
        with AuditLog(spark, log_dir, datetime(2025, 3, day, 8, 30)) as log:
            log.note("file_read", special_chars, "fine")
    assert rows_of(log.read()) == [
        (
            datetime(2025, 3, day, 8, 30),
            "file_read",
            special_chars,
            "fine",
            date(2025, 3, day),
        )
        for day in (1, 1, 2)
    ]
    contents = [
        file.read_text()
        for file in (tmp_path / "log" / "log_date=2025-03-01").glob("*.csv")
    ]
    assert len(contents) == 2 and all(
        text.startswith("timestamp;event;source;message\n") for text in contents
    )


def test_large_event_batch_is_compressed_and_read_with_uncompressed_events(
    spark, log, tmp_path
):
    with log:
        log.note("started", "run", "a note")
    assert not list(tmp_path.glob("log/*/*.gz"))
    events_df = spark.range(150_000).selectExpr(
        "'already_loaded' AS event", "'f.csv' AS source", "'row ' || id AS message"
    )
    with log:
        log.record(events_df, at_least=150_000)
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("log/*/part-*"))
        < 150_000 * 10
    )
    assert log.read().select("message").distinct().count() == 150_001
