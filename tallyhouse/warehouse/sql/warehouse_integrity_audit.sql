-- uses: stored_master
SELECT 'reseller_without_region' AS check_name, count(*) AS violations
FROM wh_resellers ANTI JOIN wh_regions USING (region_id)
UNION ALL SELECT 'order_without_reseller', count(*) FROM wh_orders ANTI JOIN wh_resellers USING (reseller_id)
UNION ALL SELECT 'line_without_order', count(*) FROM wh_order_lines ANTI JOIN wh_orders USING (order_key)
UNION ALL SELECT 'line_without_product', count(*) FROM wh_order_lines ANTI JOIN wh_products USING (product_key)
UNION ALL SELECT 'production_without_product', count(*) FROM wh_production ANTI JOIN wh_products USING (product_key)
UNION ALL SELECT 'order_without_lines', count(*) FROM wh_orders ANTI JOIN wh_order_lines USING (order_key)
UNION ALL SELECT 'shared_order_number', count(*)
FROM (FROM wh_orders QUALIFY count(*) OVER (PARTITION BY order_no) > 1)
UNION ALL SELECT 'repeated_line', count(*) - count(DISTINCT (order_key, product_key, quantity, unit_price))
FROM wh_order_lines
UNION ALL SELECT 'negative_value', (SELECT count(*) FROM wh_order_lines WHERE quantity < 0 OR unit_price < 0)
                                 + (SELECT count(*) FROM stored_master WHERE quantity < 0 OR unit_cost < 0)
UNION ALL SELECT 'text_too_long', (SELECT count(*) FROM wh_orders WHERE length(order_no) > 30)
                                + (SELECT count(*) FROM stored_master WHERE length(name) > 50)
