from tallyhouse.reports.stock import restated_stock
from tests.scaling.support import long_history
from tests.support import rows_of, make_tables
from tests.test_data_moved import ROWS, measure_shuffle


def test_new_lines_after_cutoff_date_are_not_shuffled(spark):
    before = make_tables(spark)
    added = long_history(spark)
    actual, _, shuffled_rows = measure_shuffle(
        spark, lambda: rows_of(restated_stock(before, added, "2024-12-29"))
    )
    assert actual == [(9, 0, 0, 10, -10)]
    assert 0 < shuffled_rows < ROWS / 10
