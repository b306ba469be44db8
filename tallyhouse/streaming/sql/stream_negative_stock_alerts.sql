-- uses: stock_on_hand
SELECT DISTINCT ON (product_id) product_id, line_key, balance::BIGINT AS stock
FROM (
    SELECT product_id, line_key, produced - sum(quantity) OVER (PARTITION BY product_id ORDER BY line_key) AS balance
    FROM wh_order_lines JOIN wh_products USING (product_key) JOIN stock_on_hand USING (product_id)
)
WHERE balance < 0
ORDER BY line_key
