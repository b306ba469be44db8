"""Stage the raw rows of inbox files, processing each delivery exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.inbox import read_inbox
from tallyhouse.sources.order_files import (
    ROW_SCHEMA,
    FILE_STATUS_SCHEMA,
    rejected_files,
)
from tallyhouse.storage.table_store import TableStore


class InboxStaging:
    """Manages the ``staged_rows``, ``quarantine`` and ``deliveries`` (processed files) tables under ``root``.

    All three are committed atomically, so a file, valid or not, is only marked as consumed when its run completes.
    """

    _SCHEMAS = {
        "staged_rows": ROW_SCHEMA,
        "quarantine": FILE_STATUS_SCHEMA,
        "deliveries": f"run_no int, {FILE_STATUS_SCHEMA}",
    }

    def __init__(self, spark: SparkSession, root: str):
        self.store = TableStore(spark, root, self._SCHEMAS)

    def consume(self, inbox: str, listing: DataFrame | None = None) -> None:
        """Stage the files in ``inbox`` that are not yet in ``deliveries``, restricted to ``listing`` if given."""
        txn = self.store.begin()
        files = read_inbox(
            self.store.spark, inbox, consumed=txn.read("deliveries"), listing=listing
        )
        txn.append("staged_rows", files.rows)
        txn.append("quarantine", rejected_files(files.verdicts))
        txn.append(
            "deliveries",
            files.verdicts.withColumn("run_no", F.lit(txn.base.version + 1)),
        )
        txn.commit()
