"""Access to the inbox folder where resellers deliver order files.

Executors list the folder first and fetch file contents in a separate step, so already processed deliveries
are never opened. Spark's built-in file sources cannot do that. They also skip empty files and names that
start with a dot or an underscore, all of which must be validated.
"""

import os
import re
import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from itertools import batched
from stat import S_ISREG
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The three columns form a delivery's composite key, so a file resent under the same name is a new delivery.
LISTING_SCHEMA = "file_name string, delivered_at timestamp_ntz, size_bytes bigint"

# Failure reason for a file that was removed or changed size after listing. The file is left for the next run.
FILE_CHANGED = "changed since it was listed"

_LISTING_ARROW_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "delivered_at": pa.timestamp("us"),
        "size_bytes": pa.int64(),
    }
)
_FILES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 8 << 20
_RETRY_DELAYS = (0, 0.05, 0.5)


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the files directly in ``folder``, with the columns of ``LISTING_SCHEMA``. Every action lists them again.

    A folder can only be enumerated sequentially. On a mounted file system, each file's modification time and size
    need a separate ``stat`` call, so those calls are distributed across tasks.
    """

    def list_file_names(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names in batched(_names(_resolve_filesystem(folder)[1]), _FILES_PER_BATCH):
            yield pa.record_batch({"name": pa.array(names, pa.binary())})

    def stat_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _to_record_batches(
                _stat_files(_resolve_filesystem(folder)[1], batch["name"].to_pylist())
            )

    single_partition_df = spark.range(1, numPartitions=1)
    if not isinstance(_resolve_filesystem(folder)[0], fs.LocalFileSystem):
        return single_partition_df.mapInArrow(
            lambda _: iter_listing_batches(folder), LISTING_SCHEMA
        )
    names_df = single_partition_df.mapInArrow(list_file_names, "name binary")
    return names_df.repartition(
        spark.sparkContext.defaultParallelism, "name"
    ).mapInArrow(stat_partition, LISTING_SCHEMA)


def iter_listing_batches(folder: str) -> Iterator[pa.RecordBatch]:
    """Return the folder listing as Arrow record batches.

    A missing folder is treated as empty. Non-UTF-8 bytes in file names are escaped as ``\\xNN``.
    """
    return _to_record_batches(_iter_file_entries(*_resolve_filesystem(folder)))


def read_range(file: BinaryIO, row: dict) -> bytes:
    file.seek(row["start"])
    return file.read(row["end"] - row["start"])


def fetch(
    ranges: DataFrame,
    folder: str,
    tasks: int,
    read: Callable[[BinaryIO, dict], object] = read_range,
    returns: str = "binary",
) -> DataFrame:
    """Apply ``read`` to each byte range (``start``, ``end``) of the listed files and add the result as ``content``.

    If a file cannot be opened or read in three attempts, or has changed since it was listed (``FILE_CHANGED``),
    ``content`` is null and ``failure`` holds the reason.
    """
    output_schema = StructType(
        [*ranges.schema, *StructType.fromDDL(f"content {returns}, failure string")]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(folder)
        for batch in batches:
            buffered_rows, buffered_bytes = [], 0
            for row in batch.to_pylist():
                buffered_rows.append(row | _try_reading(filesystem, root, row, read))
                buffered_bytes += row["end"] - row["start"]
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)
                    buffered_rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)

    return ranges.repartition(tasks, "file_name", "start").mapInArrow(
        fetch_partition, output_schema
    )


def restore_inbox(files: DataFrame, folder: str) -> str:
    """Write archived deliveries back to ``folder`` for reprocessing and return the folder path.

    Where the file system supports it, each file's modification time is set to its ``delivered_at``.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(folder)
        for batch in batches:
            names = batch["file_name"].to_pylist()
            mtimes_us = batch["delivered_at"].cast(pa.int64()).to_pylist()
            for name, content, mtime_us in zip(
                names, batch["content"], mtimes_us, strict=True
            ):
                if "/" in name:
                    raise ValueError(f"{name!r} is a path, not a file name")
                with filesystem.open_output_stream(
                    f"{root}/{name}", compression=None
                ) as stream:
                    stream.write(content.as_py())
                if isinstance(filesystem, fs.LocalFileSystem):
                    os.utime(f"{root}/{name}", ns=(mtime_us * 1000, mtime_us * 1000))
            yield batch.select(["file_name"])

    filesystem, root = _resolve_filesystem(folder)
    filesystem.create_dir(root)
    files.select("file_name", "content", "delivered_at").mapInArrow(
        write_partition, "file_name string"
    ).count()
    return folder


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to a PyArrow file system and path."""
    scheme, colon, rest = folder.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), os.path.abspath(folder)
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else folder)


def _iter_file_entries(
    system: fs.FileSystem, root: str
) -> Iterator[tuple[str, int, int]]:
    """Yield the name, modification time in microseconds and size of each file in ``root``.

    Mounted folders are scanned directly, because PyArrow would list them eagerly and fail on non-UTF-8 names.
    """
    if not isinstance(system, fs.LocalFileSystem):
        entries = system.get_file_info(fs.FileSelector(root, allow_not_found=True))
        yield from (
            (entry.base_name, entry.mtime_ns // 1000, entry.size)
            for entry in entries
            if entry.is_file
        )
    else:
        yield from _stat_files(root, _names(root))


def _names(root: str) -> Iterator[bytes]:
    if os.path.exists(root):
        with os.scandir(os.fsencode(root)) as entries:
            yield from (entry.name for entry in entries)


def _stat_files(root: str, names: Iterable[bytes]) -> Iterator[tuple[str, int, int]]:
    folder = os.fsencode(f"{root}/")
    for name in names:
        # The entry may have been deleted since it was listed, or may be a broken symlink.
        with suppress(OSError):
            if S_ISREG((file_stat := os.stat(folder + name)).st_mode):
                yield name.decode(
                    errors="backslashreplace"
                ), file_stat.st_mtime_ns // 1000, file_stat.st_size


def _to_record_batches(
    entries: Iterable[tuple[str, int, int]],
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(entries, _FILES_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk)), _LISTING_ARROW_SCHEMA)


def _open_file(system: fs.FileSystem, root: str, name: str) -> BinaryIO:
    if not isinstance(system, fs.LocalFileSystem):
        return system.open_input_file(f"{root}/{name}")
    folder = os.fsencode(f"{root}/")
    name_bytes = name.encode()
    if b"\\x" in name_bytes and not os.path.exists(folder + name_bytes):
        name_bytes = re.sub(
            rb"\\x([89a-f][0-9a-f])",
            lambda match: bytes([int(match[1], 16)]),
            name_bytes,
        )
    return open(folder + name_bytes, "rb")


def _try_reading(
    system: fs.FileSystem,
    root: str,
    row: dict,
    read: Callable[[BinaryIO, dict], object],
) -> dict:
    for delay in _RETRY_DELAYS:
        # Even sleep(0) yields the CPU, for longer than it takes to read a small file.
        if delay:
            time.sleep(delay)
        try:
            with _open_file(system, root, row["file_name"]) as file:
                size_matches = file.seek(0, os.SEEK_END) == row["size_bytes"]
                return (
                    {"content": read(file, row)}
                    if size_matches
                    else {"failure": FILE_CHANGED}
                )
        except FileNotFoundError:
            return {"failure": FILE_CHANGED}
        except OSError as error:
            reason = error.strerror or str(error)
    return {"failure": f"cannot be read: {reason}"}
