"""Jobs that read order files and master tables from a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.sets import union_by_name
from tallyhouse.session import create_literal_df
from tallyhouse.sources.folder import restore_inbox
from tallyhouse.sources.inbox import read_inbox
from tallyhouse.sources.master import extract_master
from tallyhouse.sources.order_files import (
    file_events,
    count_header_variants,
    validate_files,
    rejected_files,
)
from tallyhouse.specs import MASTER_TABLES, FieldKind
from tallyhouse.storage.scratch import materialize, write_table
from tallyhouse.workspace import RUN_DATE, Workspace

_INCREMENT_SCHEMA = (
    "table_name string, source_id bigint, name string, parent_id bigint, "
    "unit_cost double, quantity bigint, production_date string"
)


def inbox_file_verdicts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the validation status of each inbox file and record rejected files in ``quarantine``."""
    workspace = Workspace(spark, data_dir, output)
    status_df = materialize(validate_files(workspace.inbox_files()))
    write_table(rejected_files(status_df), f"{workspace.output}/quarantine")
    return status_df.select("file_name", "verdict", "data_rows", "missing_names")


def header_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header variant in the inbox to its feed column and flag unmatched headers."""
    return count_header_variants(Workspace(spark, data_dir).inbox_files())


def extract_order_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | str = RUN_DATE,
) -> DataFrame:
    """Read an inbox folder into one table of raw rows, logging each file and skipping invalid ones."""
    workspace = Workspace(spark, data_dir, output, run_date)
    files = read_inbox(
        spark, restore_inbox(workspace.inbox_files(), f"{workspace.output}/inbox")
    )
    with workspace.open_log() as log:
        log.record(file_events(files.verdicts))
    extras = F.transform(
        "extras", lambda field: F.concat_ws("=", field["name"], field["value"])
    )
    return files.rows.withColumn(
        "extras", F.when(F.size("extras") > 0, F.array_join(extras, "|"))
    ).drop("delivered_at")


def extract_master_increment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | str = RUN_DATE,
) -> DataFrame:
    """Return the raw master rows added since the last load, with all four tables unioned into a common schema."""
    workspace = Workspace(spark, data_dir, output, run_date)
    with workspace.open_log() as log:
        increments = extract_master(workspace.source, workspace.tables.marks(), log)
    dfs = [create_literal_df(spark, [], _INCREMENT_SCHEMA)]
    for table_name, df in increments.items():
        spec = MASTER_TABLES[table_name]
        column_mapping = {spec.key: "source_id"} | dict.fromkeys(
            spec.of_kind(FieldKind.NAME), "name"
        )
        column_mapping |= {
            field.name: "parent_id" for field in spec.fields if field.parent
        }
        dfs.append(
            df.withColumnsRenamed(column_mapping).withColumn(
                "table_name", F.lit(table_name)
            )
        )
    return union_by_name(dfs)
