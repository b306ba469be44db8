"""Merging byte spans and removing them from texts. Spans are half-open intervals ``[start, end)``."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import KEY, attach, let, text_bytes


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into a sorted ``spans`` array per ``KEY``."""

    def merge(starts: Column, ends: Column) -> Column:
        # With starts and ends sorted independently, a gap occurs wherever a start exceeds the previous end.
        run_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        run_ends = F.filter(
            ends, lambda end, i: (i == F.size(ends) - 1) | (F.get(starts, i + 1) > end)
        )
        return F.zip_with(
            run_starts,
            run_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    grouped_df = spans_df.groupBy(*KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("found")
    )
    starts = F.sort_array("found.start")
    ends = F.sort_array("found.end")
    return grouped_df.select(
        *KEY,
        let(starts, lambda starts: let(ends, lambda ends: merge(starts, ends))).alias(
            "spans"
        )
    )


def remove_spans(documents: DataFrame, merged_df: DataFrame, output: str) -> DataFrame:
    """Add a struct column with the removed ``spans``, the ``kept`` bytes, and the remaining ``text``.

    Characters partially covered by a span are also dropped from ``text``. Null texts stay null.
    """
    spans = F.col(output)
    no_spans = spans.isNull()
    result = F.struct(
        F.coalesce(spans, F.array()).alias("spans"),
        F.when(no_spans, text_bytes())
        .otherwise(_concat_between_spans(spans, _slice_bytes).cast("binary"))
        .alias("kept"),
        F.when(no_spans, F.col("text"))
        .otherwise(_concat_between_spans(spans, _slice_at_char_boundaries))
        .alias("text"),
    )
    # Spans grow with the corpus, so force a sort-merge join to avoid a broadcast and keep the same plan at any scale.
    return attach(
        documents, merged_df.hint("merge"), F.col("spans"), output
    ).withColumn(output, result)


def _concat_between_spans(
    spans: Column, slice_fn: Callable[[Column, Column, Column], Column]
) -> Column:
    def concat_slices(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        return F.array_join(
            F.zip_with(
                starts,
                ends,
                lambda start, end: slice_fn(data, start, end).cast("string"),
            ),
            "",
        )

    return let(text_bytes(), concat_slices)


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return F.substring(data, start + 1, end - start)


def _slice_at_char_boundaries(data: Column, start: Column, end: Column) -> Column:
    def find_boundary(offset: Column, step: int) -> Column:
        # A UTF-8 character has up to three continuation bytes.
        positions = [offset + step * distance for distance in range(4)]
        is_continuation = [
            _slice_bytes(data, pos, pos + 1).between(F.lit(b"\x80"), F.lit(b"\xbf"))
            for pos in positions[:-1]
        ]
        return F.coalesce(
            *(F.when(~flag, pos) for flag, pos in zip(is_continuation, positions)),
            positions[-1]
        )

    return _slice_bytes(data, find_boundary(start, 1), find_boundary(end, -1))
