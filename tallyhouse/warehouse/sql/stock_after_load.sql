-- uses: load_order_lines, load_production
SELECT product_id, product_name,
       coalesce(sum(quantity) FILTER (production_id IS NOT NULL), 0)::BIGINT AS produced,
       coalesce(sum(quantity) FILTER (line_key IS NOT NULL), 0)::BIGINT AS ordered,
       produced - ordered AS stock
FROM all_products LEFT JOIN (
    FROM wh_production UNION ALL BY NAME FROM load_production
    UNION ALL BY NAME FROM wh_order_lines UNION ALL BY NAME FROM load_order_lines
) USING (product_key)
GROUP BY product_id, product_name
