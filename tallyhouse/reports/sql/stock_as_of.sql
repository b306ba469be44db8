-- uses: movements
SELECT product_id, product_name,
       coalesce(sum(produced), 0)::BIGINT AS produced,
       coalesce(sum(ordered), 0)::BIGINT AS ordered,
       coalesce(sum(produced - ordered), 0)::BIGINT AS stock
FROM wh_products LEFT JOIN (FROM movements WHERE day <= DATE '2024-06-28') USING (product_key)
GROUP BY ALL
