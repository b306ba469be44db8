"""Tests for inbox and source system ingestion. File contents and credentials are synthetic."""

import errno
import os
import random
import sqlite3
from contextlib import closing
from datetime import date

import pyarrow.parquet as pq
import pytest

from tallyhouse.quality.validation import validate_master_tables
from tallyhouse.sources import databases, folder
from tallyhouse.sources.databases import open_source
from tallyhouse.sources.folder import LISTING_SCHEMA, list_folder, restore_inbox
from tallyhouse.sources.inbox import read_inbox
from tallyhouse.sources.master import extract_master
from tallyhouse.sources.order_files import validate_files
from tallyhouse.sources.staging import InboxStaging
from tallyhouse.specs import MASTER_TABLES
from tallyhouse.storage.table_store import Change
from tallyhouse.workspace import INBOX_SCHEMA, Workspace
from tests.support import arrow_table, make_df, rows_of, make_tables

HEADER = b"num_cmd,date,id_revendeur,id_pdt,quantite,prix_unitaire"
EMPTY_WATERMARKS = dict.fromkeys(MASTER_TABLES)


def read_logged_events(log):
    log.flush()
    return set(rows_of(log.read().select("event", "source")))


def test_file_validation_results(spark):
    cases = {
        "a.txt": (HEADER, "ignored", None, None),
        "b.CSV": (HEADER + b"\r\n1,2\r\n\r\n,,", "file_read", 2, None),
        "c.csv": (HEADER, "file_read", 0, None),
        "d.csv": (b"", "file_unreadable", None, None),
        "e.csv": (HEADER + b"\n\xe9", "file_unreadable", None, None),
        "f.csv": (HEADER + b'\n"open', "file_unreadable", None, None),
        "g.csv": (HEADER + b"\n1,2,3,4,5,6,7", "file_unreadable", None, None),
        "h.csv": (HEADER + ", Qté ".encode(), "ambiguous_columns", None, None),
        "i.csv": (
            b"pu,qty,article,revendeur",
            "missing_columns",
            None,
            "order_date,order_no",
        ),
    }
    files_df = make_df(
        spark,
        [(name, "2025-12-01", case[0]) for name, case in cases.items()],
        INBOX_SCHEMA,
    )
    results_df = validate_files(files_df).drop("delivered_at", "size_bytes")
    assert rows_of(results_df.drop("problem")) == [
        (name, *case[1:]) for name, case in cases.items()
    ]
    assert rows_of(results_df.select("file_name", "problem").dropna()) == [
        ("d.csv", "no header"),
        ("e.csv", "not UTF-8 text"),
        ("f.csv", "a quote is never closed"),
        ("g.csv", "a record has more fields than the header"),
    ]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "one.csv").write_bytes(HEADER + b"\n\nA,d,r,p,q,u\nB,,r")
    alternate_header = (
        "Z,Unit Cost,Zone,QTY,Article,Revendeur,Date,N° commande,a".encode()
    )
    (tmp_path / "two.csv").write_bytes(alternate_header + b'\n1,u,z,q,p,r,d,"C\n", 2')
    extra_fields = [{"name": "a", "value": " 2"}, {"name": "z", "value": "1"}]
    (tmp_path / "archive.csv").mkdir()
    (tmp_path / "archive.csv" / "old.csv").write_bytes(HEADER + b"\nX")
    assert rows_of(read_inbox(spark, str(tmp_path)).rows.drop("delivered_at")) == [
        ("one.csv", 1, "A", "d", "r", None, "p", "q", "u", []),
        ("one.csv", 2, "B", None, "r", None, None, None, None, []),
        ("two.csv", 1, "C\n", "d", "r", "z", "p", "q", "u", extra_fields),
    ]


@pytest.mark.parametrize("piece_bytes", [7, 90])
def test_chunked_read_matches_whole_file_read(spark, odd_dir, tmp_path, piece_bytes):
    inbox = restore_inbox(Workspace(spark, odd_dir).inbox_files(), str(tmp_path))
    rng = random.Random(piece_bytes)
    field_values = [
        "é",
        "",
        'a"b',
        '"a,b"',
        '"\n"',
        '"a\n\nb,""c""\r\n,"',
        '"\n""\n"',
        '"' + "x\n" * 70 + '"',
    ]
    for i in range(40):
        records = [
            ",".join(rng.choices(field_values, k=rng.randint(1, 7))) for _ in range(30)
        ]
        suffix = rng.choice(["", "", "\n", "\n\n", '\n"open', "\n" + "," * 7])
        body = "\n".join(["", *records, suffix]).encode()
        (tmp_path / f"{i}.csv").write_bytes(b'\xef\xbb\xbf"x,y",' + HEADER + body)
    fragments = [
        b'"',
        b",",
        b"\n",
        b"\r",
        b" ",
        b"a",
        "é".encode(),
        b"qty",
        HEADER,
        HEADER + b"\n",
    ]
    for i in range(150):
        (tmp_path / f"scraps {i}.csv").write_bytes(
            b"".join(rng.choices(fragments, k=rng.randint(3, 14)))
        )
    (tmp_path / "cut character.csv").write_bytes(
        HEADER + "\n€€€€€€€€€€€€€€".encode()[:-1]
    )
    unchunked = read_inbox(spark, inbox)
    chunked = read_inbox(spark, inbox, piece_bytes=piece_bytes)
    assert rows_of(chunked.verdicts) == rows_of(unchunked.verdicts)
    assert rows_of(chunked.rows) == rows_of(unchunked.rows)


def test_large_malformed_files_are_validated_in_chunks(spark, tmp_path, monkeypatch):
    line = b"A,2025-01-01,1,2,3,4"
    contents = {
        "cr.csv": b"\r".join([HEADER, *[line] * 3000]),
        "good.csv": b"\n".join([HEADER, *[line] * 3000]),
        "one name.csv": b"x" * 60_000,
        "one record.csv": HEADER + b"\n" + line * 3000,
        "quote.csv": b"\n".join([HEADER, b'"' + line, *[line] * 3000]),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    original_try_reading = folder._try_reading

    def read_with_size_check(filesystem, root, row, read):
        assert row["end"] - row["start"] <= 10_000
        return original_try_reading(filesystem, root, row, read)

    monkeypatch.setattr(folder, "_try_reading", read_with_size_check)
    result = read_inbox(spark, str(tmp_path), piece_bytes=5000)
    assert rows_of(
        result.verdicts.select("file_name", "verdict", "data_rows", "problem")
    ) == [
        ("cr.csv", "ambiguous_columns", None, None),
        ("good.csv", "file_read", 3000, None),
        ("one name.csv", "missing_columns", None, None),
        (
            "one record.csv",
            "file_unreadable",
            None,
            "a record has more fields than the header",
        ),
        ("quote.csv", "file_unreadable", None, "a quote is never closed"),
    ]
    assert rows_of(result.rows.select("source_row")) == [
        (row,) for row in range(1, 3001)
    ]


def test_staging_tolerates_bad_files_and_is_idempotent(spark, tmp_path, monkeypatch):
    inbox = tmp_path / "inbox"
    staging = InboxStaging(spark, str(tmp_path / "staging"))
    inbox.mkdir()
    for name in (
        b"caf\xe9.csv",
        b"caf\xe9.txt",
        b"good.csv",
        b"locked.csv",
        b"worn.csv",
    ):
        (inbox / os.fsdecode(name)).write_bytes(HEADER + b"\nA")
    (inbox / "loop.csv").symlink_to(inbox / "loop.csv")
    original_open_file = folder._open_file

    def open_with_injected_errors(filesystem, root, name):
        if name == "locked.csv":
            raise PermissionError(errno.EACCES, "Permission denied")
        return (
            open(f"{root}/{name}", "ab")
            if name == "worn.csv"
            else original_open_file(filesystem, root, name)
        )

    monkeypatch.setattr(folder, "_open_file", open_with_injected_errors)
    staging.consume(str(inbox))
    staging.consume(str(inbox))
    assert rows_of(
        staging.store.read("deliveries").select(
            "file_name", "run_no", "verdict", "problem"
        )
    ) == [
        ("caf\\xe9.csv", 1, "file_read", None),
        ("good.csv", 1, "file_read", None),
        ("locked.csv", 1, "file_unreadable", "cannot be read: Permission denied"),
        ("worn.csv", 1, "file_unreadable", "cannot be read: read"),
    ]
    assert staging.store.read("staged_rows").count() == 2


def test_listing_runs_lazily_in_a_task_and_is_not_inlined_in_query_plan(
    spark, tmp_path, capsys
):
    listing_df = list_folder(spark, str(tmp_path))
    (tmp_path / "late.csv").touch()
    listing_df.explain("extended")
    assert "LocalRelation" not in capsys.readouterr().out
    assert rows_of(listing_df.drop("delivered_at")) == [("late.csv", 0)]


def test_missing_inbox_returns_empty_result(spark, tmp_path):
    result = read_inbox(spark, str(tmp_path / "nowhere"))
    assert result.rows.isEmpty() and result.verdicts.isEmpty()


def test_skips_files_modified_or_deleted_after_listing(spark, tmp_path):
    (tmp_path / "growing.csv").write_bytes(HEADER)
    listing_df = make_df(
        spark,
        [*rows_of(list_folder(spark, str(tmp_path))), ("gone.csv", None, 1)],
        LISTING_SCHEMA,
    )
    (tmp_path / "growing.csv").write_bytes(HEADER + b"\nA")
    assert read_inbox(spark, str(tmp_path), listing=listing_df).verdicts.isEmpty()


def test_restore_inbox_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="not a file name"):
        restore_inbox(
            make_df(spark, [("../escaped.csv", "2025-12-01", b"")], INBOX_SCHEMA),
            str(tmp_path / "inbox"),
        )


def test_deliveries_are_staged_exactly_once_after_failed_commit(
    spark, tmp_path, monkeypatch
):
    inbox = tmp_path / "inbox"
    staging = InboxStaging(spark, str(tmp_path / "staging"))
    inbox.mkdir()
    (inbox / "week.csv").write_bytes(HEADER + b"\nA")
    (inbox / "empty.csv").touch()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Change, "commit", lambda self: 1 / 0)
        staging.consume(str(inbox))
    staging.consume(str(inbox))
    (inbox / "week.csv").write_bytes(HEADER + b"\nB")
    staging.consume(str(inbox))
    staging.consume(str(inbox))

    deliveries_df = staging.store.read("deliveries").select("run_no", "file_name")
    assert rows_of(deliveries_df) == [
        (1, "empty.csv"),
        (1, "week.csv"),
        (2, "week.csv"),
    ]
    assert rows_of(staging.store.read("staged_rows").select("order_no")) == [
        ("A",),
        ("B",),
    ]
    quarantine_df = staging.store.read("quarantine").select("file_name", "verdict")
    assert rows_of(quarantine_df) == [("empty.csv", "file_unreadable")]


def test_invalid_source_tables_are_logged_and_skipped(spark, tmp_path, log):
    regions = arrow_table(
        [(-1, "a"), (0, "b"), (1, " C ")], "region_id int, region_name string"
    )
    pq.write_table(regions, tmp_path / "src_regions.parquet")
    pq.write_table(
        arrow_table([(1,)], "product_id bigint"), tmp_path / "src_products.parquet"
    )
    (tmp_path / "src_production.parquet").write_text("not a table")

    tables = extract_master(
        open_source(spark, str(tmp_path)), EMPTY_WATERMARKS | {"regions": -1}, log
    )
    assert {name: rows_of(df) for name, df in tables.items()} == {
        "regions": [(0, "b"), (1, " C ")]
    }
    assert read_logged_events(log) == {
        ("table_read", "regions"),
        ("renamed", "regions"),
        ("table_unreadable", "resellers"),
        ("missing_columns", "products"),
        ("table_unreadable", "production"),
    }
    assert (
        log.read()
        .filter("message = 'no column for cout_unitaire,product_name'")
        .count()
        == 1
    )


def test_sqlite_source(spark, tmp_path, log):
    path = str(tmp_path / "master.db")
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.execute(
            "CREATE TABLE produit (product_id INTEGER PRIMARY KEY, product_name, cout_unitaire)"
        )
        connection.execute(
            "CREATE TABLE region (region_id INTEGER PRIMARY KEY, region_name)"
        )
        costs = [*((n, n / 3) for n in range(50)), (99, "?")]
        connection.executemany("INSERT INTO produit VALUES (?, 'Câble', ?)", costs)
    watermarks = {"products": 9, "regions": None, "production": None}
    tables = extract_master(open_source(spark, path), watermarks, log)
    assert rows_of(tables["products"]) == [
        *((n, "Câble", str(n / 3)) for n in range(10, 50)),
        (99, "Câble", "?"),
    ]
    assert tables["products"].columns == ["product_id", "product_name", "unit_cost"]
    assert tables["regions"].isEmpty()
    assert ("table_unreadable", "production") in read_logged_events(log)


def test_fractional_source_quantity_is_preserved_for_validation(spark, tmp_path, log):
    path = str(tmp_path / "master.db")
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.execute(
            "CREATE TABLE production (production_id INTEGER, product_id, quantity, date_production)"
        )
        connection.execute(
            "INSERT INTO production VALUES (1, 7.0, 2.5, '2025-01-02'), (2, 7, 'few', '2025-01-02')"
        )
    extracted = extract_master(open_source(spark, path), {"production": None}, log)
    validated_df = validate_master_tables(
        extracted, make_tables(spark, products=[(1, 7, "p", "1")]), date(2025, 2, 1)
    )["production"]
    assert rows_of(validated_df.select("quantity", "outcome")) == [
        (None, "missing_value"),
        (2.5, "kept"),
    ]


@pytest.mark.parametrize(
    "location", ["{}/nowhere", "{}/nowhere.db", "jdbc:nothing://host/stock"]
)
def test_unavailable_source_is_logged(spark, tmp_path, log, location):
    assert (
        extract_master(
            open_source(spark, location.format(tmp_path)), EMPTY_WATERMARKS, log
        )
        == {}
    )
    assert read_logged_events(log) == {
        ("source_unavailable", location.format(tmp_path))
    }


def test_sqlite_string_conversion_falls_back_to_per_value_only_for_mixed_or_float_columns(
    monkeypatch,
):
    fallback_calls = []
    monkeypatch.setattr(
        databases,
        "_texts",
        lambda values, original=databases._texts: fallback_calls.append(1)
        or original(values),
    )
    for column in [
        (1, None, -(2**63)),
        ("é", None, ""),
        (None,),
        (1, 2.0, "x", None),
        (0.1 + 0.2, 1e22),
    ]:
        assert databases._to_string_array(column).to_pylist() == [
            None if value is None else str(value) for value in column
        ]
    assert len(fallback_calls) == 2
