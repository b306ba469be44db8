"""End-to-end ETL tests on a small synthetic dataset whose results can be verified by hand."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tallyhouse.plans.etl import run_etl, run_feed
from tallyhouse.reports.export import read_exports
from tallyhouse.warehouse.batch import load_batch
from tallyhouse.warehouse.tables import METADATA_SCHEMAS, SCHEMAS, Warehouse
from tallyhouse.workspace import Workspace
from tests.support import rows_of, write_folder

SEED = {
    "src_regions": [(0, "Îlots"), (1, " Nord ")],
    "src_resellers": [(1, "Alpha", 0), (2, "Beta", 1)],
    "src_products": [(20, "Clé USB", 4.0), (30, "Écran", 90.0)],
    "src_production": [
        (1, 20, 10, "2025-05-01"),
        (2, 30, 3, "2025-05-02"),
        (3, 30, -1, "2025-05-02"),
    ],
}
INCREMENT = {"src_resellers": [(3, "Gamma", 1)], "src_products": [(40, "Souris", 5.0)]}
FILES = {
    "a.csv": (
        "cmd,date,revendeur,produit,qte,pu\n"
        "A1,2025-06-01,01,20,4,6.5\n"
        "A1,2025-06-01,1,30,4.5,100\n"
        "A1,2025-06-01,1,40,1,8\n"
    ),
    "b.csv": (
        "Prix,Qté,Article,Revendeur,Date,CMD\n"
        "7,2,20,3,2025-06-02,G1\n"
        "7,deux,20,2,2025-06-02,B1\n"
        "7,1,20,2,2025-06-02,B1\n"
    ),
    "c.csv": "produit,qte\n20,1\n",
}


def deliver(inbox: Path) -> None:
    inbox.mkdir(exist_ok=True)
    for name, text in FILES.items():
        (inbox / name).write_text(text, encoding="utf-8")


def outcomes(result):
    validated_df = result.batch.judged["order_feed"]
    return [
        outcome
        for *_, outcome in rows_of(
            validated_df.select("source_file", "source_row", "outcome")
        )
    ]


def test_incremental_runs_are_idempotent_and_handle_late_arriving_dimensions(
    spark, tmp_path
):
    seed_dir = write_folder(tmp_path / "seed", SEED)
    paths = {name: str(tmp_path / name) for name in ("inbox", "warehouse", "output")}
    run = partial(run_etl, spark, run_date="2025-06-30", **paths)
    deliver(tmp_path / "inbox")

    initial_run = run(source=seed_dir)
    assert outcomes(initial_run) == [
        "kept",
        "kept",
        "unknown_reference",
        "unknown_reference",
        "missing_value",
        "kept",
    ]
    assert initial_run.batch.loaded == dict.fromkeys(SCHEMAS, 2) | {"order_lines": 3}
    assert initial_run.warehouse.marks() == {
        "regions": 1,
        "resellers": 2,
        "products": 30,
        "production": 2,
    }
    assert rows_of(spark.table("v_stock")) == [
        (20, "clé usb", 10, 5, 5),
        (30, "écran", 3, 5, -2),
    ]
    assert "etat_stocks_2025-06-30_" in initial_run.snapshot.path
    assert rows_of(initial_run.snapshot.oversold) == [(30, "écran", -2)]
    assert {event for event, in rows_of(initial_run.log.read().select("event"))} == {
        "warehouse_created",
        "table_read",
        "renamed",
        "file_read",
        "missing_columns",
        "extracted",
        "cleaned",
        "loaded",
        "bad_format",
        "missing_value",
        "negative_value",
        "unknown_reference",
        "negative_stock",
        "published",
    }

    noop_run = run(source=seed_dir)
    assert (outcomes(noop_run), noop_run.batch.loaded, noop_run.snapshot) == (
        [],
        {},
        None,
    )
    runs = rows_of(noop_run.warehouse["runs"].drop("run_date"))
    # The lot with a negative quantity is above the high-water mark, so every run reads and rejects it.
    assert runs == [(1, "loaded", 2, 1, 15, 4, 11), (2, "all_rejected", 0, 0, 1, 1, 0)]

    deliver(tmp_path / "inbox")
    incremental_run = run(
        source=write_folder(tmp_path / "grown", INCREMENT, on_top_of=seed_dir)
    )
    assert outcomes(incremental_run) == [
        *["already_loaded"] * 3,
        "kept",
        "missing_value",
        "already_loaded",
    ]
    assert rows_of(
        incremental_run.warehouse["orders"].select("order_key", "order_no")
    ) == [(1, "a1"), (2, "b1"), (3, "g1")]
    assert rows_of(spark.table("v_chiffre_affaires_par_region")) == [
        (0, "îlots", 526, 1),
        (1, "nord", 21, 2),
    ]
    exported_df = read_exports(spark, [incremental_run.snapshot.path]).select("record")
    assert rows_of(exported_df) == [
        ("20;clé usb;10;7;3",),
        ("30;écran;3;5;-2",),
        ("40;souris;0;0;0",),
    ]


def test_retry_after_partial_write_matches_uninterrupted_run(spark, odd_dir, tmp_path):
    def run(name, stop_after=None):
        def inject_failure(table):
            if table == stop_after:
                raise InterruptedError

        workspace = Workspace(spark, odd_dir, str(tmp_path / name))
        paths = {
            "source": odd_dir,
            "warehouse": workspace.warehouse().store.root,
            "output": workspace.output,
        }
        return run_feed(
            workspace.raw_feed(),
            run_date=workspace.run_date,
            on_written=inject_failure,
            **paths
        )

    def collect_outputs(result):
        rejected_df = (
            result.log.read()
            .filter(F.col("event").isin("duplicate_row", "bad_format"))
            .drop("timestamp")
        )
        return [
            rows_of(rejected_df),
            *(
                rows_of(result.warehouse[name])
                for name in [*SCHEMAS, *METADATA_SCHEMAS]
            ),
        ]

    for table in ("products", "order_lines"):
        with pytest.raises(InterruptedError):
            run("stopped", stop_after=table)
        assert (
            Warehouse(spark, str(tmp_path / "stopped" / "warehouse"))
            .store.head()
            .version
            == 1
        )
    assert collect_outputs(run("stopped")) == collect_outputs(run("unbroken"))
    assert outcomes(run("stopped")) == []


def test_next_run_retries_failed_publish(spark, tmp_path):
    paths = {name: str(tmp_path / name) for name in ("inbox", "warehouse")}
    run = partial(run_etl, spark, source=write_folder(tmp_path / "seed", SEED), **paths)
    (tmp_path / "exports").touch()
    with pytest.raises(Exception, match="exports"):
        run(output=str(tmp_path))
    retry_run = run(output=str(tmp_path / "output"))
    assert (
        not retry_run.batch.loaded
        and read_exports(spark, [retry_run.snapshot.path]).count() == 2
    )


def test_single_pass_load_matches_sequential_loads(spark, odd_dir, tmp_path, log):
    single_pass, sequential = (
        Workspace(spark, odd_dir, str(tmp_path / name)).warehouse()
        for name in ("at_once", "in_turn")
    )
    feed_df = (
        Workspace(spark, odd_dir)
        .raw_feed()
        .withColumn("turn", F.floor(F.month("delivered_at") / 5))
    )
    load_batch(
        single_pass, {"order_feed": feed_df}, date(2025, 12, 31), log, turn=["turn"]
    )
    for batch_index in range(3):
        load_batch(
            sequential,
            {"order_feed": feed_df.filter(F.col("turn") == batch_index)},
            date(2025, 12, 31),
            log,
        )
    for name in ("orders", "order_lines", "rejected_rows"):
        assert rows_of(single_pass[name].drop("load_no")) == rows_of(
            sequential[name].drop("load_no")
        )
