"""A set of Parquet tables with atomic multi-table commits.

Every write goes to a new folder. A transaction becomes visible once its commit file, which lists the
folders of each table, is written. A job that fails before committing leaves only unreferenced folders, so
it is safe to rerun. Data is never overwritten or deleted. Only one writer at a time is supported.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import count
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.session import create_literal_df
from tallyhouse.storage import files

_PARTITION_COLUMN = "part"
# Marks a folder that replaces earlier ones. Repeated once per compaction level.
_REWRITTEN_SUFFIX = "-rewritten"


@dataclass(frozen=True)
class Commit:
    """A snapshot of the store. ``state`` holds writer metadata, such as read progress."""

    version: int = 0
    schemas: dict[str, str] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    state: dict[str, Any] = field(default_factory=dict)


class TableStore:
    """The tables under ``root``, each with a declared DDL schema. ``on_commit`` is called after each commit."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, str],
        on_commit: Callable[[], None] | None = None,
    ):
        self.spark = spark
        self.root = root
        self.schemas = schemas
        self.on_commit = on_commit

    def head(self) -> Commit:
        """Return the latest commit, or version 0 if there is none. Versions are contiguous, allowing binary search."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self.commit_path(version))

        upper_bound = next(filter(is_missing, (2**power for power in count())))
        return self.commit_at(bisect_left(range(1, upper_bound), True, key=is_missing))

    def commit_at(self, version: int) -> Commit:
        if version == 0:
            return Commit()
        return Commit(
            **json.loads(files.read_text(self.spark, self.commit_path(version)))
        )

    def commit_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:010d}.json"

    def read(
        self, table: str, at: Commit | None = None, since: Commit | None = None
    ) -> DataFrame:
        """Read a table as of commit ``at`` (the latest by default), or only the rows appended after ``since``."""
        at = at or self.head()
        folders = at.folders.get(table, [])
        if not since or not since.version:
            return self.scan(table, folders)
        seen = set(since.folders.get(table, []))
        if any(_REWRITTEN_SUFFIX in folder for folder in folders if folder not in seen):
            # The originally appended folders survive a rewrite, so recover them from the intermediate commits.
            commits = map(self.commit_at, range(since.version + 1, at.version + 1))
            folders = dict.fromkeys(
                folder for commit in commits for folder in commit.folders.get(table, [])
            )
        return self.scan(
            table,
            [
                folder
                for folder in folders
                if folder not in seen and _REWRITTEN_SUFFIX not in folder
            ],
        )

    def read_partition(self, table: str, value: str) -> DataFrame:
        """Read one partition of a table written by ``Change.replace_partitions``, without scanning the others."""
        folders = self.head().folders.get(table, [])
        return self.scan(
            table, [folder for folder in folders if partition_of(folder) == value]
        )

    def scan(self, table: str, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], self.schemas[table])
        reader = self.spark.read.schema(self.schemas[table])
        return reader.parquet(*map(self.locate, folders), recursiveFileLookup=True)

    def locate(self, folder: str) -> str:
        """Resolve a folder's full path. Managed folders are relative to the root so that the store can be moved."""
        return folder if ":/" in folder else f"{self.root}/{folder}"

    def begin(self) -> "Change":
        return Change(self)


class Change:
    """A transaction whose writes are invisible to readers until ``commit``. ``base`` is its starting commit."""

    def __init__(self, store: TableStore):
        self._store = store
        self.base = store.head()
        self._folders = {
            table: list(self.base.folders.get(table, [])) for table in store.schemas
        }

    def read(self, table: str) -> DataFrame:
        """Read a table, including this transaction's uncommitted writes."""
        return self._store.scan(table, self._folders[table])

    def attach(self, table: str, path: str) -> None:
        """Add existing Parquet data to a table without copying it."""
        self._folders[table].append(files.qualify_path(self._store.spark, path))

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows to a table and return them as stored."""
        return self._store.scan(table, self._write(table, df, self._new_folder(table)))

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Replace a table's contents with ``df`` and return the rows as stored. They do not count as appended."""
        return self._store.scan(table, self.rewrite(table, self._folders[table], df))

    def rewrite(
        self,
        table: str,
        old_folders: Sequence[str],
        df: DataFrame,
        partition_by: str = "",
        order: Sequence[str] = (),
    ) -> list[str]:
        """Replace ``old_folders`` with ``df``. Return the new folders: one per partition, or one if unpartitioned."""
        self._drop(table, old_folders)
        return self._write(
            table, df, self._new_folder(table) + _REWRITTEN_SUFFIX, partition_by, order
        )

    def replace_partitions(
        self, table: str, df: DataFrame, column: str, emptied: Sequence[str] = ()
    ) -> None:
        """Replace the partitions whose ``column`` value appears in ``df``, plus those listed in ``emptied``."""
        old_folders = list(self._folders[table])
        # Rebalancing avoids small files while still splitting a large partition across several tasks.
        replaced = {
            *emptied,
            *map(
                partition_of,
                self.rewrite(table, [], df.hint("rebalance", column), column),
            ),
        }
        self._drop(
            table,
            [folder for folder in old_folders if partition_of(folder) in replaced],
        )

    def merge_folders(
        self, table: str, transform: Callable[[DataFrame], DataFrame], fan_in: int = 8
    ) -> bool:
        """Compact each level that has at least ``fan_in`` committed folders into one folder, applying ``transform``.

        Tiered compaction keeps the folder count and write amplification logarithmic in the number of appends.
        Return whether anything was compacted.
        """
        by_level: dict[int, list[str]] = {}
        for folder in self.base.folders.get(table, []):
            if folder.startswith(f"{table}/") and partition_of(folder) is None:
                by_level.setdefault(folder.count(_REWRITTEN_SUFFIX), []).append(folder)
        to_compact = {
            level: folders
            for level, folders in by_level.items()
            if len(folders) >= fan_in
        }
        for level, folders in to_compact.items():
            self._drop(table, folders)
            compacted_folder = self._new_folder(table) + _REWRITTEN_SUFFIX * (level + 1)
            self._write(
                table, transform(self._store.scan(table, folders)), compacted_folder
            )
        return bool(to_compact)

    def commit(self, **state: Any) -> Commit:
        """Commit all writes atomically, merging ``state`` into the base commit's state.

        Raises ``FileExistsError`` if another writer has committed since this transaction began.
        """
        commit = Commit(
            self.base.version + 1,
            dict(self._store.schemas),
            self._folders,
            self.base.state | state,
        )
        commit_json = json.dumps(asdict(commit), indent=1)
        files.write_new_text(
            self._store.spark, self._store.commit_path(commit.version), commit_json
        )
        if self._store.on_commit:
            self._store.on_commit()
        return commit

    def _new_folder(self, table: str) -> str:
        return f"{table}/{self.base.version + 1:010d}-{uuid4().hex}"

    def _drop(self, table: str, folders: Sequence[str]) -> None:
        dropped = set(folders)
        self._folders[table] = [
            folder for folder in self._folders[table] if folder not in dropped
        ]

    def _write(
        self,
        table: str,
        df: DataFrame,
        folder: str,
        partition_by: str = "",
        order: Sequence[str] = (),
    ) -> list[str]:
        schema = StructType.fromDDL(self._store.schemas[table])
        path = self._store.locate(folder)
        if partition_by:
            df = df.withColumn(_PARTITION_COLUMN, F.col(partition_by).cast("string"))
            schema = schema.add(_PARTITION_COLUMN, "string")
            order = [_PARTITION_COLUMN, *order]
        df = df.sortWithinPartitions(*order) if order else df
        df.select(*schema.names).to(schema).write.parquet(
            path, partitionBy=_PARTITION_COLUMN if partition_by else None
        )
        new_folders = [folder]
        if partition_by:
            new_folders = [
                f"{folder}/{name}"
                for name in files.list_names(self._store.spark, path)
                if "=" in name
            ]
        self._folders[table] += new_folders
        return new_folders


def partition_of(folder: str) -> str | None:
    """Return the partition value in a folder's path, or ``None`` if it is not a partition folder."""
    _, marker, value = folder.rpartition(f"/{_PARTITION_COLUMN}=")
    return value if marker else None
