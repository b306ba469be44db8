-- uses: movements
SELECT product_id, day AS stock_date, sum(produced)::BIGINT AS produced, sum(ordered)::BIGINT AS ordered,
       (sum(sum(produced - ordered)) OVER (PARTITION BY product_id ORDER BY day))::BIGINT AS stock
FROM movements JOIN wh_products USING (product_key)
GROUP BY product_id, day
