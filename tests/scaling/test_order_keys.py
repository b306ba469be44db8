import random

from tallyhouse.quality.values import cast_columns
from tallyhouse.specs import ORDER_FEED
from tallyhouse.storage.scratch import materialize
from tallyhouse.warehouse.loading import Load
from tallyhouse.workspace import FEED_SCHEMA
from tests.support import make_df, rows_of
from tests.test_data_moved import (
    PARENTS,
    ROWS,
    make_large_feed,
    measure_shuffle,
    make_warehouse,
)


def test_load_shuffles_each_line_once(spark, tmp_path):
    load = Load(make_warehouse(spark, tmp_path, **PARENTS))
    valid_lines = materialize(cast_columns(make_large_feed(spark), ORDER_FEED))
    _, _, shuffled_rows = measure_shuffle(
        spark, lambda: load.add_rows({ORDER_FEED.name: valid_lines})
    )
    assert rows_of(load.appended["order_lines"]) == [
        (n + 1, n // 10 + 1, 1, n, 2) for n in range(ROWS)
    ]
    assert 0 < shuffled_rows < 1.5 * ROWS


def test_long_interleaved_and_conflicting_orders_attach_to_their_last_header(
    spark, tmp_path
):
    rng, source_lines = random.Random(1), []
    for _ in range(300):
        source_lines += [
            (f"n{rng.randrange(400)}", rng.choice((1, 1, 1, 2)))
        ] * rng.choice((1, 1, 2, 3, 63, 64, 65, 200))
    feed = [
        (
            f"{n // 1000:03}.csv",
            n % 1000,
            "2025-06-30",
            order_no,
            "2025-06-30",
            str(reseller_id),
            None,
            "9",
            "1",
            "2",
        )
        for n, (order_no, reseller_id) in enumerate(source_lines)
    ]
    rng.shuffle(feed)
    existing_rows = dict(
        PARENTS,
        orders=[(70, "old", "2024-01-01", 1)],
        order_lines=[(60, 70, 1, 1, "1")],
    )
    load = Load(make_warehouse(spark, tmp_path, **existing_rows))
    load.add_rows(
        {
            ORDER_FEED.name: materialize(
                cast_columns(make_df(spark, feed, FEED_SCHEMA), ORDER_FEED)
            )
        }
    )

    headers = [
        (key, *header)
        for key, header in enumerate(dict.fromkeys(source_lines), start=71)
    ]
    last_key_by_order = {order_no: key for key, order_no, _ in headers}
    lines = [
        (key, last_key_by_order[order_no])
        for key, (order_no, _) in enumerate(source_lines, start=61)
    ]
    assert rows_of(load.appended["orders"].drop("order_date")) == headers
    assert (
        rows_of(load.appended["order_lines"].select("line_key", "order_key")) == lines
    )
