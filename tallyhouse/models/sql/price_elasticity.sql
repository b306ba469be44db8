SELECT product_id, count(*) AS line_count,
       regr_slope(ln(quantity), ln(unit_price)) AS elasticity,
       regr_intercept(ln(quantity), ln(unit_price)) AS intercept
FROM wh_order_lines JOIN wh_products USING (product_key)
WHERE quantity > 0 AND unit_price > 0
  AND 3 * unit_price::DECIMAL(38, 4) >= unit_cost AND unit_price <= 3 * unit_cost::DECIMAL(38, 4)
GROUP BY product_id
HAVING line_count >= 30 AND 100 * max(unit_price)::DECIMAL(38, 4) >= 101 * min(unit_price)::DECIMAL(38, 4)
