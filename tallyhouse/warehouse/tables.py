"""The six warehouse tables and the metadata committed with them.

``*_id`` columns and ``order_no`` are natural keys from the source; ``*_key`` columns are surrogate keys.
Stock is not stored in a table: it is derived as production minus orders.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import cache
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.sets import union_by_name
from tallyhouse.sources.order_files import FILE_STATUS_SCHEMA
from tallyhouse.specs import MASTER_TABLES, ORDER_PARENTS
from tallyhouse.storage.table_store import Commit, TableStore
from tallyhouse.warehouse.shared_views import is_published, publish_views

# Parent tables come before their children, and each table's primary key is its first column.
SCHEMAS = {
    "regions": "region_id bigint, region_name string",
    "resellers": "reseller_id bigint, reseller_name string, region_id bigint",
    "products": "product_key bigint, product_id bigint, product_name string, unit_cost decimal(18,4)",
    "production": "production_id bigint, product_key bigint, quantity int, production_date date",
    "orders": "order_key bigint, order_no string, order_date date, reseller_id bigint",
    "order_lines": "line_key bigint, order_key bigint, product_key bigint, quantity int, unit_price decimal(18,4)",
}
PRIMARY_KEYS = {name: schema.split()[0] for name, schema in SCHEMAS.items()}
PARENTS = {
    "regions": (),
    "resellers": ("regions",),
    "products": (),
    "production": ("products",),
    "orders": ("resellers",),
    "order_lines": ("orders", "products"),
}

# The tables involved in loading orders.
ORDER_TABLES = (*ORDER_PARENTS, "orders", "order_lines")

METADATA_SCHEMAS = {
    # Every processed file and its status. Serves as both the ingestion log and the quarantine list.
    "deliveries": FILE_STATUS_SCHEMA,
    "rejected_rows": (
        "table_name string, source string, source_row bigint, delivery_week date, "
        "reason string, column_name string, load_no bigint"
    ),
    "runs": (
        "run_no int, run_date date, status string, files_read bigint, files_refused bigint, "
        "extracted bigint, rejected bigint, loaded bigint"
    ),
    "recoveries": (
        "file_name string, delivered_at timestamp_ntz, size_bytes bigint, "
        "encoding string, separator string, data_rows bigint, loaded_rows bigint, ordered bigint"
    ),
    "replaced_lines": f"{SCHEMAS['order_lines']}, load_no bigint",
}


class Tables:
    """Read-only access to the warehouse tables through the given ``read`` function."""

    def __init__(self, spark: SparkSession, read: Callable[[str], DataFrame]):
        self.spark = spark
        self._read = read

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name)

    def snapshot(self) -> "Tables":
        """Return a snapshot that lists each table's files on first access and reuses the result."""
        return Tables(self.spark, cache(self._read))

    def marks(self, names: Iterable[str] = MASTER_TABLES) -> dict[str, int | None]:
        """Return the high-water mark (largest source id) of each given master table, or ``None`` if it is empty."""
        return {
            name: stats.mark
            for name, stats in collect_table_stats(
                {name: self[name] for name in names}
            ).items()
        }


class Warehouse(Tables):
    """A writable warehouse. Reads always see the latest committed load, never a partial one."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = TableStore(
            spark, root, SCHEMAS | METADATA_SCHEMAS, on_commit=self._repoint_views
        )
        super().__init__(spark, self.store.read)

    def exists(self) -> bool:
        return self.store.head().version > 0

    def create(self, initial_paths: Mapping[str, str] | None = None) -> Self:
        """Create the tables, either empty or from the existing Parquet data in ``initial_paths``, keyed by table name.

        Rows are immutable, so existing data is referenced rather than copied, and is never modified.
        """
        if self.exists():
            raise FileExistsError(f"there is a warehouse at {self.store.root}")
        transaction = self.store.begin()
        for name, path in (initial_paths or {}).items():
            transaction.attach(name, path)
        stats = collect_table_stats(
            {name: transaction.read(name) for name in initial_paths or {}}
        )
        transaction.commit(**advance_high_water_marks(transaction.base, stats))
        return self

    def marks(self, names: Iterable[str] = MASTER_TABLES) -> dict[str, int | None]:
        """Return the high-water marks. They are stored in each commit, so a new warehouse cannot inherit stale ones."""
        stored_marks = self.store.head().state.get("mark", {})
        return {name: stored_marks.get(name) for name in names}

    def snapshot(self, commit: Commit | None = None) -> Tables:
        """Return the tables as of ``commit`` (default: latest), isolated from later loads."""
        commit = commit or self.store.head()
        return Tables(self.spark, cache(lambda name: self.store.read(name, at=commit)))

    def added(self, since: Commit, until: Commit | None = None) -> Tables:
        """The rows loaded after the commit ``since``, up to ``until`` or else the latest, as they were loaded."""
        until = until or self.store.head()
        return Tables(
            self.spark, cache(lambda name: self.store.read(name, at=until, since=since))
        )

    def _repoint_views(self) -> None:
        if is_published(self.store):
            publish_views(self.store, list(SCHEMAS))


def table_stats_aggregates(table: str) -> list[Column]:
    """Return aggregate expressions for ``row_count``, ``last_key`` and, for master tables, the high-water ``mark``."""
    source_id = (
        F.col(MASTER_TABLES[table].key)
        if table in MASTER_TABLES
        else F.lit(None).cast("bigint")
    )
    return [
        F.count("*").alias("row_count"),
        F.max(PRIMARY_KEYS[table]).alias("last_key"),
        F.max(source_id).alias("mark"),
    ]


def collect_table_stats(tables: Mapping[str, DataFrame]) -> dict[str, Row]:
    """Collect ``table_stats_aggregates`` for all given tables in a single job."""
    stats_dfs = [
        df.agg(F.lit(name).alias("table_name"), *table_stats_aggregates(name))
        for name, df in tables.items()
    ]
    return (
        {stats.table_name: stats for stats in union_by_name(stats_dfs).collect()}
        if stats_dfs
        else {}
    )


def last_key(commit: Commit, table: str) -> int | None:
    """Return the table's largest primary key as of ``commit``, or ``None`` if it was empty."""
    return commit.state.get("last_key", {}).get(table)


def next_key(commit: Commit, table: str) -> int:
    return (last_key(commit, table) or 0) + 1


def advance_high_water_marks(
    commit: Commit, added_stats: Mapping[str, Row]
) -> dict[str, dict[str, int]]:
    """Return high-water marks and last keys updated with ``added_stats``. Storing them saves the next load a scan."""
    state = {
        metric: dict(commit.state.get(metric, {})) for metric in ("mark", "last_key")
    }
    for metric, max_by_table in state.items():
        for name, stats in added_stats.items():
            if stats[metric] is not None:
                max_by_table[name] = max(
                    stats[metric], max_by_table.get(name, stats[metric])
                )
    return state
