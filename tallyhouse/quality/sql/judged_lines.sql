-- uses: typed_lines, judged_master, stored_orders
WITH known AS (
    SELECT table_name, source_id, true AS is_stored FROM stored_master
    UNION
    SELECT table_name, source_id, false FROM judged_master WHERE outcome = 'kept'
), alone AS (
    SELECT line.*,
           CASE
               WHEN reseller.source_id IS NULL OR NOT (reseller.is_stored OR sees_source) THEN 'reseller_id'
               WHEN product.source_id IS NULL OR NOT (product.is_stored OR sees_source) THEN 'product_id'
           END AS unknown,
           CASE
               WHEN value_fault IS NOT NULL THEN value_fault
               WHEN order_no IN (SELECT order_no FROM stored_orders) THEN 'already_loaded'
               WHEN row_number() OVER copies > 1 THEN 'duplicate_row'
               WHEN unknown IS NOT NULL THEN 'unknown_reference'
               WHEN length(order_no) > 30 OR units > 2147483647 THEN 'constraint_violation'
               ELSE 'kept'
           END AS outcome_if_first
    FROM typed_lines AS line
    LEFT JOIN known AS reseller ON reseller.table_name = 'resellers' AND reseller.source_id = reseller_id
    LEFT JOIN known AS product ON product.table_name = 'products' AND product.source_id = product_id
    WINDOW copies AS (
        PARTITION BY turn, order_no, order_date, reseller_id, region_id, product_id, quantity, unit_price, extras
        ORDER BY source_file, source_row
    )
)
SELECT *,
       CASE WHEN value_fault IS NULL
                 AND turn > min(turn) FILTER (outcome_if_first = 'kept') OVER (PARTITION BY order_no)
            THEN 'already_loaded' ELSE outcome_if_first END AS outcome
FROM alone
