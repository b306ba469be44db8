"""Approximate profiling and hot key detection for a feed before it is loaded."""

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.estimates.orders import distinct_sketch
from tallyhouse.functions.dates import month_start


def profile_by_month(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile raw columns by delivery month: exact row count, null count and max length; approximate distinct count."""
    profiles = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.max(F.length(name)).alias("max_length"),
            F.hll_sketch_estimate(distinct_sketch(name)).alias("distinct_estimate"),
        )
        for name in columns
    )
    by_month = feed.groupBy(month_start(F.col("delivered_at")).alias("month_start"))
    return by_month.agg(F.array(*profiles).alias("columns")).select(
        "month_start", F.inline("columns")
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float, max_counters: int = 1000
) -> DataFrame:
    """Find the values of integer ``columns`` that occur in roughly ``min_share`` of the rows or more.

    Each task keeps a Misra-Gries summary of at most ``max_counters`` values per column, and only the summaries
    are shuffled. Counts are never overestimated, and are underestimated by less than ``row_count / max_counters``.
    Every value that reaches ``min_share`` is reported, and none that falls short by more than that error bound.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = {
            name: pd.Series([], pd.Index([], "int64"), "int64") for name in columns
        }
        for batch in batches:
            for name in columns:
                counts = summaries[name].add(
                    batch[name].drop_null().to_pandas().value_counts(), fill_value=0
                )
                if len(counts) > max_counters:
                    counts -= counts.nlargest(max_counters + 1).iloc[-1]
                summaries[name] = counts[counts > 0].astype("int64")
        for name, counts in summaries.items():
            names = pa.repeat(name, len(counts))
            yield pa.record_batch(
                {
                    "column_name": names,
                    "key_value": counts.index.values,
                    "rows": counts.values,
                }
            )

    return (
        df.select(*columns)
        .mapInArrow(
            summarize_partition, "column_name string, key_value bigint, rows bigint"
        )
        .groupBy("column_name", "key_value")
        .agg(F.sum("rows").alias("row_estimate"))
        .where(F.col("row_estimate") >= (min_share - 1 / max_counters) * df.count())
    )
