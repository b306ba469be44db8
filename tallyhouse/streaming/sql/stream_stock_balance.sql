-- uses: stock_on_hand
SELECT product_id, produced, ordered, stock, count(*) AS movements
FROM (SELECT product_key FROM wh_production UNION ALL SELECT product_key FROM wh_order_lines)
JOIN wh_products USING (product_key)
JOIN stock_on_hand USING (product_id)
GROUP BY ALL
