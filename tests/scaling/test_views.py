from tallyhouse.reports.views import ReportViews
from tests.scaling.support import long_history
from tests.support import rows_of
from tests.test_data_moved import ROWS, measure_shuffle


def test_quantities_by_region_shuffle_each_line_once(spark):
    views = ReportViews(long_history(spark)).create()
    actual, _, shuffled_rows = measure_shuffle(
        spark, lambda: rows_of(views.read("v_cmds_par_region"))
    )
    assert actual == [("north", 9, "p", ROWS)]
    assert 0 < shuffled_rows < 1.5 * ROWS
