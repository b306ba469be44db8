-- uses: regional_lines
SELECT merged_name AS region_name, product_id, product_name, sum(quantity)::BIGINT AS ordered
FROM regional_lines JOIN wh_products USING (product_key)
GROUP BY ALL
