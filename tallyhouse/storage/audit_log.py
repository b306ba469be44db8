"""Append-only audit log of what each run read, rejected, loaded and published."""

from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.sets import union_by_name
from tallyhouse.session import create_literal_df
from tallyhouse.storage import files

_EVENT_SCHEMA = "event string, source string, message string"
_LOG_SCHEMA = f"timestamp timestamp_ntz, {_EVENT_SCHEMA}, log_date date"
_CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
# Larger batches are compressed: they are too long to read in an editor and many times the size of their source rows.
_MAX_PLAIN_EVENTS = 100_000


class AuditLog:
    """Audit log stored as semicolon-separated CSV with a header, partitioned by day.

    Events are buffered and written by ``flush``, or on exiting a ``with`` block. They are
    timestamped with ``at``, the time of the run. Large batches are written as ``.csv.gz``.
    """

    def __init__(self, spark: SparkSession, folder: str, at: datetime):
        self._spark = spark
        self._folder = folder
        self.at = at
        self._notes: list[tuple[str, str, str]] = []
        self._frames: list[tuple[DataFrame, int]] = []

    def note(self, event: str, source: str, message: str) -> None:
        """Log a single run-level event."""
        self._notes.append((event, source, message))

    def record(self, events_df: DataFrame, at_least: int = 0) -> None:
        """Log a DataFrame of events built by ``to_audit_events``, without collecting it to the driver.

        ``at_least`` is a lower bound on the event count, used to decide whether to compress the output.
        """
        self._frames.append((events_df, at_least))

    def flush(self) -> None:
        """Write the buffered events. Events added concurrently by another thread are left for the next flush."""
        notes, frames = self._notes[:], self._frames[:]
        if not notes and not frames:
            return
        timestamp = F.lit(f"{self.at:%Y-%m-%d %H:%M:%S}").alias("timestamp")
        event_dfs = [
            create_literal_df(self._spark, notes, _EVENT_SCHEMA).coalesce(1),
            *(df for df, _ in frames),
        ]
        compression = (
            "gzip" if sum(count for _, count in frames) > _MAX_PLAIN_EVENTS else None
        )
        writer = (
            union_by_name(event_dfs)
            .select(timestamp, "*")
            .write.options(**_CSV_OPTIONS)
        )
        writer.csv(
            f"{self._folder}/log_date={self.at:%Y-%m-%d}",
            mode="append",
            compression=compression,
        )
        del self._notes[: len(notes)], self._frames[: len(frames)]

    def read(self) -> DataFrame:
        """Return the events written by all runs. Filter on ``log_date`` for partition pruning."""
        if not files.exists(self._spark, self._folder):
            return create_literal_df(self._spark, [], _LOG_SCHEMA)
        return self._spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(
            self._folder, schema=_LOG_SCHEMA
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(
        self, exc_type: type | None, exc_value: BaseException | None, traceback: object
    ) -> None:
        if exc_value is not None:
            self.note("run_failed", "run", describe_error(exc_value))
        self.flush()


def to_audit_events(
    df: DataFrame, event: Column | str, source: Column | str, message: Column
) -> DataFrame:
    """Build one audit event per row. String arguments are treated as literals, not column names."""
    return df.select(
        F.lit(event).alias("event"),
        F.lit(source).alias("source"),
        message.alias("message"),
    )


def describe_error(error: BaseException) -> str:
    """Format an exception as a single log line, without the JVM stack trace."""
    lines = (line.strip() for line in str(error).partition("\n\tat ")[0].splitlines())
    return " ".join([f"{type(error).__name__}:", *lines])
