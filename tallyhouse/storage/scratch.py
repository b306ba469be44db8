"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there rather than kept on executors, so they survive the loss of one.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import is_single_process, settings
from tallyhouse.storage import files

# Spark propagates this thread-local property to threads started by ``run_concurrently``.
_SHORT_LIVED = "tallyhouse.scratch"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_application_folders: dict[str, str] = {}


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors. By default it is kept until the application exits."""
    parent = spark.sparkContext.getLocalProperty(_SHORT_LIVED) or _application_folder(
        spark
    )
    return f"{parent}/{prefix}-{uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created inside the block on exit, so it does not accumulate in long-running jobs."""
    previous_folder = spark.sparkContext.getLocalProperty(_SHORT_LIVED)
    with files.temporary_folder(spark, _application_folder(spark)) as folder:
        spark.sparkContext.setLocalProperty(_SHORT_LIVED, folder)
        try:
            yield
        finally:
            spark.sparkContext.setLocalProperty(_SHORT_LIVED, previous_folder)


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    dictionary: bool = True,
    compact: bool = False,
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if ``path`` already exists.

    ``compact`` enables zstd compression, which is worthwhile for tables with as many rows as the input.
    """
    writer = rows.write.option("parquet.enable.dictionary", dictionary)
    writer.parquet(
        path, partitionBy=partition_by, compression="zstd" if compact else None
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage by writing to a scratch table.

    Unlike a checkpoint, the table supports column pruning and gives the planner accurate size statistics.
    Dictionary encoding is disabled because it slows the write and would make a large table look broadcastable.
    It is only enabled for ``compact`` tables, where saving space matters more.
    """
    return write_table(
        rows,
        scratch_folder(rows.sparkSession, "step"),
        dictionary=compact,
        compact=compact,
    )


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame], compact: bool = False
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate data.

    Shuffle files are deleted after each step and scratch tables after the last, rather than at application exit.
    """
    path = scratch_folder(spark, "outcome")
    with short_lived_scratch(spark), settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        return write_table(build_df(), path, dictionary=compact, compact=compact)


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_single_process(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def _application_folder(spark: SparkSession) -> str:
    root = _shared_root(spark)
    if root not in _application_folders:
        _application_folders[root] = files.make_application_folder(spark, root)
    return _application_folders[root]
