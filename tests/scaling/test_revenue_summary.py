from datetime import date

import pytest

from tallyhouse.operators import lookups
from tallyhouse.reports.summaries import RevenueSummary
from tests.scaling.support import history
from tests.support import rows_of
from tests.test_data_moved import ROWS, measure_shuffle, make_warehouse


def test_region_lookup_does_not_shuffle_order_headers(spark, tmp_path):
    summary = RevenueSummary(
        make_warehouse(spark, tmp_path, **history(lines_per_order=1)),
        str(tmp_path / "summary"),
    )
    _, _, shuffled_rows = measure_shuffle(spark, summary.refresh)
    expected = [
        (1, date(2024, 1, 1), 2, 1, "inserted"),
        (1, date(2025, 1, 1), 2 * (ROWS - 1), ROWS - 1, "inserted"),
    ]
    assert rows_of(summary.read()) == expected
    assert 0 < shuffled_rows < 3.5 * ROWS


@pytest.mark.parametrize(("size", "is_sent"), [(5, True), (6, False)])
def test_facts_are_broadcast_only_within_row_limit(spark, capsys, size, is_sent):
    joined = spark.range(100).join(
        lookups.broadcast_if_small(spark.range(size), max_rows=5), "id"
    )
    joined.explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_sent
    assert joined.count() == size
