-- uses: typed_lines
WITH sent AS (
    SELECT DISTINCT order_no, product_id, units AS quantity, unit_price
    FROM typed_lines
    WHERE value_fault IS NULL AND units <= 2147483647
      AND order_no IN (SELECT order_no FROM wh_orders) AND product_id IN (SELECT product_id FROM wh_products)
    QUALIFY rank() OVER (PARTITION BY order_no, product_id ORDER BY delivered_at DESC, source_file DESC) = 1
), held AS (
    SELECT order_no, product_id, quantity, unit_price
    FROM wh_order_lines JOIN wh_orders USING (order_key) JOIN wh_products USING (product_key)
), changed AS (
    SELECT DISTINCT order_no, product_id, true AS is_changed FROM (FROM sent EXCEPT FROM held)
), earlier AS (
    SELECT order_no, product_id, sum(quantity) AS held_units FROM held GROUP BY ALL
)
SELECT order_no, product_id,
       CASE WHEN held_units IS NULL THEN 'added' WHEN is_changed THEN 'replaced' ELSE 'unchanged' END AS action,
       coalesce(held_units, 0)::BIGINT AS ordered_before, count(*) AS line_count, sum(quantity)::BIGINT AS ordered,
       sum(quantity * unit_price::DECIMAL(28, 4))::DECIMAL(38, 4) AS amount
FROM (
    FROM sent SEMI JOIN changed USING (order_no, product_id)
    UNION ALL
    FROM held SEMI JOIN sent USING (order_no, product_id) ANTI JOIN changed USING (order_no, product_id)
)
LEFT JOIN changed USING (order_no, product_id) LEFT JOIN earlier USING (order_no, product_id)
GROUP BY ALL
