"""Brute-force checks for stock and market basket jobs that have no direct SQL equivalent."""

import random
from collections import Counter
from datetime import date

import pytest

from tallyhouse.inventory.allocation import allocate_fifo
from tallyhouse.inventory.jobs import stock_reservation
from tallyhouse.plain_sql import load_statement
from tallyhouse.sales.jobs import frequent_product_sets
from tests import brute_force
from tests.support import as_tuples, query_duckdb, rows_of, make_tables


@pytest.mark.usefixtures("cluster_like")
def test_fifo_matches_unit_by_unit_allocation(spark):
    rng = random.Random(5)
    lots = [
        (n, 1, rng.randint(-1, 12), date(2024, 1, rng.randint(1, 20)))
        for n in range(100)
    ]
    lines = [
        (n, rng.randint(1, 20), 1, rng.choice([0, 1, 2, 3, 40]), "1")
        for n in range(100)
    ]
    orders = [(day, "n", date(2024, 1, day), 1) for day in range(1, 21)]
    supply = sorted(
        (day.day, lot) for lot, _, quantity, day in lots for _ in range(quantity)
    )
    demand = sorted(
        (day, line) for line, day, _, quantity, _ in lines for _ in range(quantity)
    )
    unit_counts = Counter(
        (line, lot, max(lot_day - order_day, 0))
        for (order_day, line), (lot_day, lot) in zip(demand, supply)
    )
    allocated = allocate_fifo(
        make_tables(spark, production=lots, orders=orders, order_lines=lines)
    )
    assert rows_of(allocated) == sorted(
        (line, lot, 1, units, wait) for (line, lot, wait), units in unit_counts.items()
    )


@pytest.mark.usefixtures("cluster_like")
def test_stock_reservation(spark, odd_dir):
    movements_sql = f"""
        SELECT product_key, day, ordered > 0, id, produced - ordered
        FROM ({load_statement("movements")}) WHERE produced + ordered > 0
    """
    balances = brute_force.guarded_balances(
        as_tuples(query_duckdb(odd_dir, movements_sql))
    )
    rejected = [
        (line, key, day, -change, stock)
        for key, day, _, line, change, stock in balances
        if stock + change < 0
    ]
    assert rejected and rows_of(stock_reservation(spark, odd_dir)) == sorted(rejected)


def test_frequent_product_sets(spark, odd_dir):
    baskets_sql = "SELECT DISTINCT order_key, product_id FROM wh_order_lines JOIN wh_products USING (product_key)"
    items = query_duckdb(odd_dir, baskets_sql)
    itemsets = brute_force.frequent_itemsets(as_tuples(items), 20)
    assert max(map(len, itemsets)) > 2
    expected = sorted(
        (",".join(map(str, itemset)), len(itemset), count)
        for itemset, count in itemsets.items()
    )
    assert rows_of(frequent_product_sets(spark, odd_dir)) == expected
