from pyspark.sql import functions as F

from tallyhouse.quality.validation import judge_feed
from tests.support import rows_of, make_tables
from tests.test_data_moved import (
    PARENTS,
    ROWS,
    RUN_DATE,
    make_large_feed,
    measure_shuffle,
)


def test_only_orders_spanning_multiple_batches_are_checked_for_late_lines(spark):
    overrides = {
        "order_no": F.expr(f"string(source_row % {ROWS - 1})"),
        "week": F.expr("source_row div 100"),
    }
    feed = make_large_feed(spark).withColumns(overrides)
    tables = make_tables(spark, **PARENTS)

    def count_outcomes(*batch_columns):
        return rows_of(
            judge_feed(feed, tables, {}, RUN_DATE, batch_columns)
            .groupBy("outcome")
            .count()
        )

    _, _, baseline_shuffled_rows = measure_shuffle(spark, count_outcomes)
    actual, _, batched_shuffled_rows = measure_shuffle(
        spark, lambda: count_outcomes("week")
    )
    assert actual == [("already_loaded", 1), ("kept", ROWS - 1)]
    assert 0 < batched_shuffled_rows - baseline_shuffled_rows < 2.5 * ROWS
