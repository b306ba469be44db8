-- uses: period_lines
SELECT period, merged_name AS region_name, product_id, product_name, sum(quantity)::BIGINT AS ordered
FROM period_lines JOIN wh_products USING (product_key)
GROUP BY ALL
