"""Sinks that apply each micro-batch to stored tables exactly once."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.storage import files
from tallyhouse.storage.scratch import short_lived_scratch
from tallyhouse.storage.table_store import Change, TableStore


def for_each_batch(
    stream: DataFrame, store: TableStore, batch_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that checkpoints under the store's root and frees scratch space after each batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(store.spark):
            batch_fn(batch_df, batch_id)

    return stream.writeStream.option(
        "checkpointLocation", f"{store.root}/checkpoint"
    ).foreachBatch(process_batch)


def for_each_new_batch(
    stream: DataFrame, store: TableStore, batch_fn: Callable[[DataFrame, dict], None]
) -> DataStreamWriter:
    """Build a writer that calls ``batch_fn`` once per batch, passing progress metadata it must commit with its writes.

    On restart, Spark reruns the last batch unless it was recorded as complete; the stored batch ID detects such reruns.
    Batch IDs are specific to a checkpoint, so a different checkpoint is rejected to avoid skipping or duplicating rows.
    """

    def process_if_new(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            files.read_text(store.spark, f"{store.root}/checkpoint/metadata")
        )["id"]
        state = store.head().state
        if state.get("query", query_id) != query_id:
            raise RuntimeError(
                f"{store.root} was fed from another checkpoint; restore that, or start in a new folder"
            )
        if batch_id > state.get("batch", -1):
            batch_fn(batch_df, {"query": query_id, "batch": batch_id})
        else:
            # Spark's state store is only updated if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()

    return for_each_batch(stream, store, process_if_new)


def write_to_store(
    stream: DataFrame,
    store: TableStore,
    merge_fn: Callable[[Change, DataFrame], object],
) -> DataStreamWriter:
    """Build a writer that calls ``merge_fn`` for each batch and commits its writes exactly once."""

    def commit_batch(batch_df: DataFrame, progress: dict) -> None:
        txn = store.begin()
        merge_fn(txn, batch_df)
        txn.commit(**progress)

    return for_each_new_batch(stream, store, commit_batch)


def catch_up(writer: DataStreamWriter) -> None:
    """Resume a stream from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


class UpsertTable:
    """A merge-on-read table holding the latest row per ``key`` of a streaming aggregate.

    Each batch appends only its changed rows. Every ``compact_after`` batches, compaction drops superseded rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: str,
        compact_after: int = 32,
    ):
        self._store = TableStore(spark, root, {"rows": f"version bigint, {schema}"})
        self._key = key
        self._compact_after = compact_after

    def writer(self, aggregate: DataFrame) -> DataStreamWriter:
        def upsert(txn: Change, updates: DataFrame) -> None:
            txn.append(
                "rows", updates.withColumn("version", F.lit(txn.base.version + 1))
            )
            if len(txn.base.folders.get("rows", [])) >= self._compact_after:
                txn.replace("rows", self._latest(txn.read("rows")))

        return write_to_store(aggregate, self._store, upsert).outputMode("update")

    def read(self) -> DataFrame:
        return self._latest(self._store.read("rows")).drop("version")

    def _latest(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(self._key)
            .agg(F.max_by(F.struct("*"), "version").alias("row"))
            .select("row.*")
        )
