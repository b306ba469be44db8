"""Catalog views of the warehouse tables and standard reports, available to every session that shares the catalog.

Each view reads the folders of a single commit and is replaced atomically, so it never exposes a partial load. The
folders are registered as external tables whose names are never reused, because other sessions cache table metadata.
"""

import json
import re
from collections.abc import Mapping, Sequence
from hashlib import sha256
from string import Template

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tallyhouse.functions.numbers import ROUNDED_TOTAL_TYPE
from tallyhouse.functions.text import fold_sql
from tallyhouse.storage import files
from tallyhouse.storage.table_store import TableStore

_MERGED_REGIONS_SQL = f"""
    SELECT region_id, min(region_id) OVER same_name AS merged_id, min(region_name) OVER same_name AS merged_name
    FROM $regions
    WINDOW same_name AS (PARTITION BY {fold_sql("region_name")})"""

# User queries depend on these view names. The catalog stores views as text, so the reports are defined in SQL.
# Order lines are shuffled at most once, regardless of the number of resellers, and names are joined after aggregation.
REPORT_VIEWS = {
    "v_stock": """
        SELECT product_id, product_name, zeroifnull(produced) AS produced, zeroifnull(ordered) AS ordered,
               zeroifnull(produced) - zeroifnull(ordered) AS stock
        FROM $products
        LEFT JOIN (SELECT product_key, sum(quantity) AS produced FROM $production GROUP BY ALL) USING (product_key)
        LEFT JOIN (SELECT product_key, sum(quantity) AS ordered FROM $order_lines GROUP BY ALL) USING (product_key)
        ORDER BY product_id""",
    "v_cmds_par_region": f"""
        SELECT merged_name AS region_name, product_id, product_name, ordered
        FROM (
            SELECT merged_id, product_key, sum(quantity) AS ordered
            FROM $resellers
            JOIN ({_MERGED_REGIONS_SQL}) USING (region_id)
            JOIN $orders USING (reseller_id)
            JOIN $order_lines USING (order_key)
            GROUP BY ALL
        )
        JOIN $products USING (product_key)
        JOIN (SELECT DISTINCT merged_id, merged_name FROM ({_MERGED_REGIONS_SQL})) USING (merged_id)
        ORDER BY {fold_sql("region_name")}, product_id""",
    "v_chiffre_affaires_par_region": f"""
        SELECT region_id, region_name, CAST(round(sum(amount), 2) AS {ROUNDED_TOTAL_TYPE}) AS revenue,
               max(order_count) AS order_count
        FROM (
            SELECT region_id, sum(amount) AS amount, count(DISTINCT order_no) AS order_count
            FROM (SELECT order_key, sum(quantity * unit_price) AS amount FROM $order_lines GROUP BY ALL)
            JOIN $orders USING (order_key)
            JOIN $resellers USING (reseller_id)
            GROUP BY ALL
        )
        JOIN $regions USING (region_id)
        GROUP BY ALL
        ORDER BY {fold_sql("region_name")}, region_id""",
}

# This view's comment records which warehouse is published and which external tables back the views.
_METADATA_VIEW = "v_stock"


def publish_views(store: TableStore, tables: Sequence[str]) -> None:
    """Create or replace ``REPORT_VIEWS`` and a ``wh_<table>`` view for each of ``tables`` in the current database."""
    spark = store.spark
    commit = store.head()
    old_metadata = _read_view_metadata(store.spark)
    subqueries, active_tables = {}, []
    for table in tables:
        external_tables = [
            _create_external_table(store, table, location)
            for location in _locations(store, commit.folders.get(table, []))
        ]
        null_columns = ", ".join(
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
            for f in _schema(store, table)
        )
        selects = [
            f"SELECT * FROM {external_table}" for external_table in external_tables
        ] or [f"SELECT {null_columns} WHERE false"]
        subqueries[table] = f"({' UNION ALL '.join(selects)})"
        active_tables += external_tables

    views = {
        f"wh_{table}": f"SELECT * FROM ${table}" for table in tables
    } | REPORT_VIEWS
    metadata = {
        "warehouse": files.qualify_path(spark, store.root),
        "in_use": active_tables,
        "retired": old_metadata.get("in_use", []),
    }
    if (
        active_tables == old_metadata.get("in_use")
        and is_published(store)
        and all(map(spark.catalog.tableExists, views))
    ):
        return
    for name, query in views.items():
        comment = (
            f"COMMENT {_sql_string_literal(json.dumps(metadata))}"
            if name == _METADATA_VIEW
            else ""
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {name} {comment} AS {Template(query).substitute(subqueries)}"
        )
    # Keep newly retired tables until the next publish, as queries currently being planned may still reference them.
    for external_table in set(old_metadata.get("retired", [])).difference(
        active_tables, metadata["retired"]
    ):
        spark.sql(f"DROP TABLE IF EXISTS {external_table}")


def is_published(store: TableStore) -> bool:
    """Check whether the views in the current database point to this store."""
    return _read_view_metadata(store.spark).get("warehouse") == files.qualify_path(
        store.spark, store.root
    )


def _read_view_metadata(spark: SparkSession) -> Mapping:
    # Qualify the name with its database so it cannot resolve to a temporary view.
    name = f"`{spark.catalog.currentDatabase()}`.{_METADATA_VIEW}"
    if not spark.catalog.tableExists(name):
        return {}
    comment = spark.catalog.getTable(name).description or ""
    return json.loads(comment) if comment.startswith('{"warehouse"') else {}


def _locations(store: TableStore, folders: Sequence[str]) -> list[str]:
    """Return the path of each attached external folder, plus a single glob for all folders managed by the store."""

    def escape_glob(path: str) -> str:
        return re.sub(
            r"[\\*?\[\]{}]", r"\\\g<0>", files.qualify_path(store.spark, path)
        )

    managed_folders = [folder for folder in folders if store.locate(folder) != folder]
    external_paths = [
        escape_glob(folder) for folder in folders if store.locate(folder) == folder
    ]
    return external_paths + [
        f"{escape_glob(store.root)}/{{{','.join(managed_folders)}}}"
    ] * bool(managed_folders)


def _create_external_table(store: TableStore, table: str, location: str) -> str:
    """Create an external table over ``location`` if needed, and return its name. Dropping it does not delete files."""
    name = f"files_of_{table}_{sha256(location.encode()).hexdigest()[:16]}"
    definition = (
        f"({store.schemas[table]}) USING parquet OPTIONS (recursiveFileLookup true)"
    )
    store.spark.sql(
        f"CREATE EXTERNAL TABLE IF NOT EXISTS {name} {definition} LOCATION {_sql_string_literal(location)}"
    )
    return name


def _schema(store: TableStore, table: str) -> StructType:
    return StructType.fromDDL(store.schemas[table])


def _sql_string_literal(text: str) -> str:
    return "'" + re.sub(r"[\\']", r"\\\g<0>", text) + "'"
