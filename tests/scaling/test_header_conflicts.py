from datetime import date

from pyspark.sql import functions as F

from tallyhouse.quality.values import cast_columns
from tallyhouse.specs import ORDER_FEED
from tallyhouse.storage.scratch import materialize
from tallyhouse.warehouse.headers import header_conflicts
from tests.support import rows_of
from tests.test_data_moved import ROWS, make_large_feed, measure_shuffle


def test_headers_are_derived_only_for_orders_with_conflicting_lines(spark):
    reseller_id = F.expr(
        "CASE source_row WHEN 3 THEN '2' WHEN 13 THEN NULL ELSE '1' END"
    )
    lines = materialize(
        cast_columns(
            make_large_feed(spark, "string(id)").withColumn("reseller_id", reseller_id),
            ORDER_FEED,
        )
    )
    actual, _, shuffled_rows = measure_shuffle(
        spark, lambda: rows_of(header_conflicts(lines))
    )
    assert actual == [
        ("n0", 2, 2, 10, date(2025, 6, 30), 2, 9),
        ("n1", 2, 1, 10, date(2025, 6, 30), None, 9),
    ]
    assert 0 < shuffled_rows < ROWS / 5
