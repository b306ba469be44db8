SELECT line_key, product_id, unit_price, quantile_disc(unit_price, 0.5) OVER (PARTITION BY product_key) AS median_price
FROM wh_order_lines JOIN wh_products USING (product_key)
QUALIFY unit_price > 3 * median_price::DECIMAL(38, 4) OR 3 * unit_price::DECIMAL(38, 4) < median_price
