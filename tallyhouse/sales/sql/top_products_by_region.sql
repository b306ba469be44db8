-- uses: regional_lines
SELECT region_id,
       (row_number() OVER (PARTITION BY region_id ORDER BY sum(amount) DESC, product_id))::INTEGER AS position,
       product_id, round(sum(amount), 2) AS revenue, sum(quantity)::BIGINT AS ordered
FROM regional_lines JOIN wh_products USING (product_key)
GROUP BY region_id, product_id
QUALIFY position <= 10
