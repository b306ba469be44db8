-- uses: load_order_lines, load_production, movements
SELECT product_id,
       sum(reported)::BIGINT AS stock_before,
       sum(produced)::BIGINT AS late_produced,
       sum(ordered)::BIGINT AS late_ordered,
       stock_before + late_produced - late_ordered AS stock_after
FROM (
    SELECT product_key, day, produced - ordered AS reported, 0 AS produced, 0 AS ordered
    FROM movements SEMI JOIN wh_products USING (product_key)
    UNION ALL
    SELECT product_key, production_date, 0, quantity, 0 FROM load_production
    UNION ALL
    SELECT product_key, order_date, 0, 0, quantity FROM load_order_lines JOIN load_order_headers USING (order_key)
)
JOIN all_products USING (product_key)
WHERE day <= DATE '2024-12-29'
GROUP BY product_id
HAVING late_produced > 0 OR late_ordered > 0
