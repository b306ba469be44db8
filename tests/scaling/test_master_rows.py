from tallyhouse.quality.validation import validate_master_tables
from tests.support import rows_of, make_tables
from tests.test_data_moved import PARENTS, ROWS, RUN_DATE, measure_shuffle


def test_detects_duplicate_and_already_loaded_keys_in_one_shuffle(spark):
    products = spark.range(ROWS).selectExpr(
        "greatest(id, 1) AS product_id", "'p' AS product_name", "1 AS unit_cost"
    )
    validated = validate_master_tables(
        {"products": products}, make_tables(spark, **PARENTS), RUN_DATE
    )["products"]
    actual, _, shuffled_rows = measure_shuffle(
        spark, lambda: rows_of(validated.groupBy("outcome").count())
    )
    assert actual == [("already_loaded", 1), ("duplicate_key", 1), ("kept", ROWS - 2)]
    assert 0 < shuffled_rows < 1.5 * ROWS
