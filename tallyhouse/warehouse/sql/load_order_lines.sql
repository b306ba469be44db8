-- uses: load_order_headers, all_products
SELECT (SELECT coalesce(max(line_key), 0) FROM wh_order_lines) + place AS line_key,
       order_key, product_key, units::INTEGER AS quantity, unit_price
FROM kept_lines
JOIN (SELECT order_no, max(order_key) AS order_key FROM load_order_headers GROUP BY order_no) USING (order_no)
JOIN all_products USING (product_id)
