"""CSV exports for French-locale spreadsheets: byte-order mark, semicolons and decimal commas."""

from collections.abc import Sequence
from datetime import datetime
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructField

from tallyhouse.functions.csv_text import split_records
from tallyhouse.functions.text import BYTE_ORDER_MARK
from tallyhouse.operators.sets import union_by_name
from tallyhouse.storage import files

# Just under the spreadsheet row limit.
ROWS_PER_FILE = 1_000_000

_SEPARATOR = ";"
_CSV_OPTIONS = {
    "sep": _SEPARATOR,
    "header": True,
    "escape": '"',
    # A first field starting with the comment character gets quoted, so use the separator, which is quoted anyway.
    "comment": _SEPARATOR,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_report(
    df: DataFrame,
    folder: str,
    name: str,
    export_time: datetime,
    headers: Sequence[str] | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> str:
    """Write a report as CSV to ``<folder>/<name>_<time>`` and return that path.

    Part files are written in parallel, each with a BOM and header; their numbering preserves the report's
    row order. Existing exports are never overwritten: another export in the same minute gets a suffix.
    """
    first_header, *other_headers = headers or df.columns
    localized_df = df.select(
        *(_localize_decimal(df[index], field) for index, field in enumerate(df.schema))
    )
    base_path = f"{folder}/{name}_{export_time:%Y-%m-%d_%H-%M}"
    candidate_paths = chain(
        [base_path], (f"{base_path}_{suffix}" for suffix in count(2))
    )
    path = next(
        path for path in candidate_paths if not files.exists(df.sparkSession, path)
    )
    localized_df.toDF(BYTE_ORDER_MARK + first_header, *other_headers).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=rows_per_file
    ).csv(path)
    return path


def read_exports(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read exported data records as text, returning ``export_name``, a 1-based ``position`` and ``record``."""
    file_path = F.col("file")
    contents = union_by_name(
        spark.read.text(path, wholetext=True).select(
            F.lit(path.rpartition("/")[2]).alias("export_name"),
            F.col("_metadata.file_path").alias("file"),
            split_records(F.col("value"), _SEPARATOR).alias("records"),
        )
        for path in paths
    )
    # Spark numbers part files by task, then by sequence within the task.
    sort_keys = (
        F.regexp_extract(file_path, pattern, 1).cast("int")
        for pattern in (r"/part-(\d+)[^/]*$", r"c(\d+)\.csv$")
    )
    export_window = Window.partitionBy(
        F.regexp_replace(file_path, "[^/]*$", "")
    ).orderBy(*sort_keys)
    row_offset = F.sum(F.size("records") - 1).over(
        export_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        contents.select(
            "export_name", "file", F.posexplode("records").alias("index", "record")
        )
        .filter(F.col("index") > 0)
        .join(contents.select("file", F.zeroifnull(row_offset).alias("offset")), "file")
        .select(
            "export_name",
            (F.col("offset") + F.col("index")).alias("position"),
            "record",
        )
    )


def _localize_decimal(value: Column, field: StructField) -> Column:
    return (
        F.translate(value.cast("string"), ".", ",")
        if isinstance(field.dataType, FractionalType)
        else value
    )
