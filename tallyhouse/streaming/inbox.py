"""Watch the inbox and stage the rows of each incoming order file."""

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tallyhouse.sources.folder import LISTING_SCHEMA, iter_listing_batches
from tallyhouse.sources.staging import InboxStaging
from tallyhouse.streaming.sink import for_each_batch


def build_inbox_staging_writer(inbox: str, staging: InboxStaging) -> DataStreamWriter:
    """Build a writer that stages incoming files. The ledger ensures exactly-once staging even if a file is relisted."""
    spark = staging.store.spark
    spark.dataSource.register(InboxWatcher)
    listings = spark.readStream.format(InboxWatcher.name()).load(inbox)
    return for_each_batch(
        listings, staging.store, lambda listing, _: staging.consume(inbox, listing)
    )


class InboxWatcher(DataSource):
    """A streaming source that emits a folder's file listing, built on an executor, whenever the folder changes.

    Spark's built-in file source would miss empty files and deliveries that reuse a file name.
    """

    @classmethod
    def name(cls) -> str:
        return "inbox"

    def schema(self) -> str:
        return LISTING_SCHEMA

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _ListingReader(self.options["path"])


class _ListingReader(DataSourceStreamReader):
    """A stream reader that uses a hash of the listing as its offset, to avoid tracking file names."""

    def __init__(self, folder: str):
        self._folder = folder

    def initialOffset(self) -> dict:
        return {"digest": sha256().hexdigest()}

    def latestOffset(self) -> dict:
        digest = sha256()
        for batch in iter_listing_batches(self._folder):
            digest.update(batch.serialize())
        return {"digest": digest.hexdigest()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(self._folder)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return iter_listing_batches(partition.value)
