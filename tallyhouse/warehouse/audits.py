"""Warehouse integrity checks and reconciliation against the source system."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.sets import union_by_name
from tallyhouse.quality.values import cast_columns
from tallyhouse.specs import (
    MASTER_TABLES,
    MAX_NAME_LENGTH,
    MAX_ORDER_NO_LENGTH,
    FieldKind,
    TableSpec,
)
from tallyhouse.warehouse.tables import PRIMARY_KEYS, Tables


def integrity_violations(tables: Tables) -> DataFrame:
    """Count the rows violating each constraint that a database would enforce but plain files do not.

    Rows are counted per key before any join, so only distinct keys are shuffled.
    """

    def count_by(table: str, *columns: str) -> DataFrame:
        return tables[table].groupBy(*columns).agg(F.count("*").alias("rows"))

    def find_orphans(table: str, parent: str) -> DataFrame:
        return count_by(table, PRIMARY_KEYS[parent]).join(
            tables[parent], PRIMARY_KEYS[parent], "left_anti"
        )

    def find_violations(conditions: Mapping[str, Column]) -> DataFrame:
        return union_by_name(
            tables[table].filter(cond).select(F.lit(1).alias("rows"))
            for table, cond in conditions.items()
        )

    line_counts = count_by(
        "order_lines", "order_key", "product_key", "quantity", "unit_price"
    )
    violations = {
        "reseller_without_region": find_orphans("resellers", "regions"),
        "order_without_reseller": find_orphans("orders", "resellers"),
        "line_without_order": find_orphans("order_lines", "orders"),
        "line_without_product": find_orphans("order_lines", "products"),
        "production_without_product": find_orphans("production", "products"),
        "order_without_lines": tables["orders"]
        .join(count_by("order_lines", "order_key"), "order_key", "left_anti")
        .select(F.lit(1).alias("rows")),
        "shared_order_number": count_by("orders", "order_no").filter(F.col("rows") > 1),
        "repeated_line": line_counts.withColumn("rows", F.col("rows") - 1),
        "negative_value": find_violations(
            {
                "order_lines": (F.col("quantity") < 0) | (F.col("unit_price") < 0),
                "production": F.col("quantity") < 0,
                "products": F.col("unit_cost") < 0,
            }
        ),
        "text_too_long": find_violations(
            {
                "regions": F.length("region_name") > MAX_NAME_LENGTH,
                "resellers": F.length("reseller_name") > MAX_NAME_LENGTH,
                "products": F.length("product_name") > MAX_NAME_LENGTH,
                "orders": F.length("order_no") > MAX_ORDER_NO_LENGTH,
            }
        ),
    }
    return union_by_name(
        df.agg(
            F.lit(check).alias("check_name"),
            F.zeroifnull(F.sum("rows")).alias("violations"),
        )
        for check, df in violations.items()
    )


def skipped_rows(
    source_dfs: Mapping[str, DataFrame], tables: Tables
) -> dict[str, DataFrame]:
    """Return the raw master rows at or below their table's high-water mark that are missing from the warehouse."""
    skipped = {}
    for name, high_water_mark in tables.marks(source_dfs).items():
        key = MASTER_TABLES[name].key
        skipped[name] = (
            source_dfs[name]
            .filter(F.col(key) <= high_water_mark)
            .join(tables[name], key, "left_anti")
        )
    return skipped


def source_drift(source_dfs: Mapping[str, DataFrame], tables: Tables) -> DataFrame:
    """Return the master IDs, up to each high-water mark, whose rows differ between the raw source and the warehouse.

    ``drift`` is never_loaded, deleted or changed. For changed rows, ``changed_fields`` lists the differing fields.
    """
    high_water_marks = tables.marks(source_dfs)
    differences = []
    for name, df in source_dfs.items():
        spec, stored = MASTER_TABLES[name], tables[name]
        if name == "production":
            stored = stored.join(
                tables["products"].select("product_key", "product_id"),
                "product_key",
                "left",
            )
        typed_df = cast_columns(
            df.filter(F.col(spec.key) <= high_water_marks[name]), spec
        )
        differences.append(
            _diff_table(typed_df.fillna("", spec.of_kind(FieldKind.NAME)), stored, spec)
        )
    return union_by_name(differences)


def _diff_table(source: DataFrame, stored: DataFrame, spec: TableSpec) -> DataFrame:
    labels = {
        "name" if field.kind is FieldKind.NAME else field.name: field.name
        for field in spec.fields[1:]
    }

    def to_keyed_struct(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            F.col(spec.key).alias("source_id"), F.struct(*labels.values()).alias(side)
        )

    def label_if_differs(label: str) -> Column:
        return F.when(
            F.col(f"source.{labels[label]}") == F.col(f"stored.{labels[label]}"), None
        ).otherwise(label)

    changed_fields = F.concat_ws(",", *map(label_if_differs, sorted(labels)))
    drift = F.when(F.isnull("stored"), "never_loaded").when(
        F.isnull("source"), "deleted"
    )
    drift = drift.when(changed_fields != "", "changed")
    return (
        to_keyed_struct(source, "source")
        .join(to_keyed_struct(stored, "stored"), "source_id", "full")
        .select(
            F.lit(spec.name).alias("table_name"),
            "source_id",
            drift.alias("drift"),
            F.when(drift == "changed", changed_fields).alias("changed_fields"),
        )
        .filter(F.isnotnull("drift"))
    )
