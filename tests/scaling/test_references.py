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


def test_foreign_key_checks_do_not_shuffle_lines(spark):
    unknown_keys = {
        "reseller_id": F.expr("if(source_row < 2, '5', '1')"),
        "product_id": F.expr("if(source_row < 5, 8, 9)"),
    }
    feed = make_large_feed(spark).withColumns(unknown_keys)
    tables = make_tables(spark, **PARENTS)
    actual, _, shuffled_rows = measure_shuffle(
        spark,
        lambda: rows_of(
            judge_feed(feed, tables, {}, RUN_DATE).groupBy("fault_column").count()
        ),
    )
    assert actual == [(None, ROWS - 5), ("product_id", 3), ("reseller_id", 2)]
    assert 0 < shuffled_rows < 2.5 * ROWS
