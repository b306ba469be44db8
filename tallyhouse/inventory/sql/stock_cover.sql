-- uses: movements
SELECT product_id,
       coalesce(sum(produced - ordered), 0)::BIGINT AS stock,
       coalesce(sum(ordered) FILTER (day >= DATE '2024-09-30'), 0)::BIGINT AS recent_ordered,
       CASE WHEN recent_ordered > 0 THEN greatest(stock * 91 / recent_ordered, 0) END AS cover_days,
       greatest(ceil(recent_ordered * 28 / 91)::BIGINT - stock, 0) AS shortfall
FROM wh_products LEFT JOIN (FROM movements WHERE day <= DATE '2024-12-29') USING (product_key)
GROUP BY product_id
