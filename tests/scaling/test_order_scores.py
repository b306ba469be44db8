from tallyhouse.models.unusual_orders import score_orders
from tallyhouse.quality.values import cast_columns
from tallyhouse.specs import ORDER_FEED
from tallyhouse.storage.scratch import materialize
from tests.scaling.support import long_history
from tests.test_data_moved import ROWS, make_large_feed, measure_shuffle


def test_lines_are_aggregated_by_order_before_shuffle(spark):
    lines = materialize(cast_columns(make_large_feed(spark), ORDER_FEED))
    tables = long_history(spark)
    scored, _, shuffled_rows = measure_shuffle(
        spark, lambda: score_orders(lines, tables).collect()
    )
    assert [(order.line_count, order.history_orders) for order in scored] == [
        (10, ROWS // 10)
    ] * (ROWS // 10)
    assert 0 < shuffled_rows < ROWS
