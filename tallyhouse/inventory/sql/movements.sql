SELECT product_key, production_date AS day, production_id AS id, quantity::BIGINT AS produced, 0 AS ordered
FROM wh_production
UNION ALL
SELECT product_key, order_date, line_key, 0, quantity::BIGINT FROM wh_order_lines JOIN wh_orders USING (order_key)
