"""Upsert of the full source product list into the warehouse."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordered import add_row_numbers
from tallyhouse.operators.sets import union_by_name
from tallyhouse.quality.outcomes import rejected_rows
from tallyhouse.quality.validation import validate_master_tables, filter_valid_rows
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.table_store import Commit
from tallyhouse.warehouse.tables import (
    Warehouse,
    advance_high_water_marks,
    collect_table_stats,
    next_key,
)


def merge_products(
    warehouse: Warehouse, source_df: DataFrame, run_date: date
) -> DataFrame:
    """Upsert a full raw product list into the warehouse, and return the table with each row's ``action``.

    This captures the updates that incremental extraction misses. Surrogate keys are preserved and nothing is
    deleted. Source rows that fail validation are recorded in ``rejected_rows`` and not applied.
    """
    transaction = warehouse.store.begin()
    target_df = transaction.read("products")
    # Validate against an empty snapshot, so existing products are not rejected as already loaded.
    validated_df = materialize(
        validate_master_tables(
            {"products": source_df}, warehouse.snapshot(Commit()), run_date
        )["products"]
    )
    valid_df = filter_valid_rows(validated_df)

    attributes = F.struct("product_name", "unit_cost")
    existing_df = target_df.join(
        valid_df.select("product_id", attributes.alias("offered")), "product_id", "left"
    ).select(
        "product_key",
        "product_id",
        F.coalesce("offered.product_name", "product_name").alias("product_name"),
        F.coalesce("offered.unit_cost", "unit_cost").alias("unit_cost"),
        F.when(F.col("offered") != attributes, "updated")
        .otherwise("unchanged")
        .alias("action"),
    )
    first_key = next_key(transaction.base, "products")
    new_df = add_row_numbers(
        valid_df.join(target_df, "product_id", "left_anti"),
        ["product_id"],
        "product_key",
        first_key,
    )
    merged_df = materialize(
        union_by_name([existing_df, new_df.withColumn("action", F.lit("inserted"))])
    )

    is_new = F.col("action") == "inserted"
    transaction.replace("products", merged_df.filter(~is_new))
    inserted_df = transaction.append("products", merged_df.filter(is_new))
    rejected_df = rejected_rows({"products": validated_df}).withColumn(
        "load_no", F.lit(transaction.base.version + 1)
    )
    transaction.append("rejected_rows", rejected_df)
    transaction.commit(
        **advance_high_water_marks(
            transaction.base, collect_table_stats({"products": inserted_df})
        ),
        last_load=transaction.base.version + 1
    )
    return merged_df
