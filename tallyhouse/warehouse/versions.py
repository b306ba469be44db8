"""SCD Type 2 reseller history, capturing the renames, region changes and deletions that watermark-based loads miss."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.sets import union_by_name
from tallyhouse.quality.validation import (
    KEPT,
    validate_master_tables,
    filter_valid_rows,
)
from tallyhouse.storage.scratch import materialize, short_lived_scratch
from tallyhouse.storage.table_store import TableStore
from tallyhouse.warehouse.tables import Tables


class ResellerHistory:
    """Manage the ``versions`` table under ``root`` and a ``quarantine`` table of rows rejected by the last merge.

    A version is effective from ``valid_from`` (inclusive, null for the initial load) to ``valid_to`` (exclusive).
    """

    _SCHEMAS = {
        "versions": "reseller_id bigint, version int, reseller_name string, region_id bigint, "
        "valid_from date, valid_to date",
        "quarantine": "reseller_id bigint, reseller_name string, region_id bigint, reason string, column_name string",
    }

    def __init__(self, spark: SparkSession, root: str):
        self.store = TableStore(spark, root, self._SCHEMAS)

    def merge(
        self,
        snapshot: DataFrame,
        new_regions: DataFrame,
        tables: Tables,
        effective_date: date,
    ) -> None:
        """Merge a full snapshot of raw reseller rows into the history, recording changes as of ``effective_date``.

        The first merge seeds the history from the resellers in ``tables``. Rows may also reference a region in the raw
        ``new_regions``. Invalid rows leave the history unchanged, and a reseller that reappears gets its next version.
        """
        transaction = self.store.begin()
        versions = transaction.read("versions")
        if not transaction.base.version:
            versions = union_by_name(
                [versions, tables["resellers"].withColumn("version", F.lit(1))]
            )
        # Validate against an empty resellers table so that existing resellers are not rejected as duplicates.
        reference_tables = Tables(
            tables.spark,
            lambda name: tables[name].limit(0) if name == "resellers" else tables[name],
        )
        with short_lived_scratch(tables.spark):
            validated = validate_master_tables(
                {"regions": new_regions, "resellers": snapshot},
                reference_tables,
                effective_date,
            )["resellers"]
            validated = materialize(validated)
            transaction.replace(
                "versions", _merge_scd2_versions(versions, validated, effective_date)
            )
            invalid = validated.filter(F.col("outcome") != KEPT).withColumnRenamed(
                "outcome", "reason"
            )
            transaction.replace(
                "quarantine", invalid.withColumnRenamed("fault_column", "column_name")
            )
        transaction.commit()


def _merge_scd2_versions(
    versions: DataFrame, validated: DataFrame, effective_date: date
) -> DataFrame:
    tracked_columns = F.struct("reseller_name", "region_id")
    source = validated.groupBy("reseller_id").agg(
        F.max(F.when(F.col("outcome") == KEPT, tracked_columns)).alias("offered")
    )
    should_expire = F.isnull("valid_to") & (
        F.isnull("listed") | (F.col("offered") != tracked_columns)
    )
    joined = versions.join(
        source.withColumn("listed", F.lit(True)), "reseller_id", "left"
    )
    updated = joined.withColumn(
        "valid_to", F.when(should_expire, effective_date).otherwise(F.col("valid_to"))
    )

    is_open = F.bool_or(F.isnull("valid_to")).alias("is_open")
    latest = updated.groupBy("reseller_id").agg(F.max("version").alias("last"), is_open)
    inserts = (
        filter_valid_rows(validated)
        .join(latest, "reseller_id", "left")
        .filter(~F.col("is_open").eqNullSafe(True))
    )
    return union_by_name(
        [
            updated,
            inserts.withColumns(
                {
                    "version": F.zeroifnull("last") + 1,
                    "valid_from": F.lit(effective_date),
                }
            ),
        ]
    )
