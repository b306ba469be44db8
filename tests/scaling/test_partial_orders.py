from tallyhouse.quality.diagnostics import find_partial_orders
from tests.support import rows_of
from tests.test_data_moved import ROWS, measure_shuffle


def test_orders_without_invalid_lines_are_not_shuffled(spark):
    validated = spark.range(ROWS).selectExpr(
        "concat('n', id div 10) AS order_no",
        "id AS product_id",
        "1 AS quantity",
        "2 AS unit_price",
        "if(id = 3, 'future_date', 'kept') AS outcome",
    )
    actual, _, shuffled_rows = measure_shuffle(
        spark, lambda: rows_of(find_partial_orders(validated))
    )
    assert actual == [("n0", 9, 1, 1, 18)]
    assert 0 < shuffled_rows < ROWS / 10
