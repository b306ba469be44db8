-- uses: typed_lines
WITH held AS (
    SELECT * FROM wh_order_lines JOIN wh_orders USING (order_key) JOIN wh_products USING (product_key)
)
SELECT source_file, source_row, order_no,
       CASE
           WHEN bool_or(held.quantity = line.units AND held.unit_price = line.unit_price) THEN 'replay'
           WHEN count(held.line_key) > 0 THEN 'amended'
           ELSE 'added'
       END AS status
FROM typed_lines AS line LEFT JOIN held USING (order_no, product_id)
WHERE value_fault IS NULL AND order_no IN (SELECT order_no FROM wh_orders)
GROUP BY ALL
