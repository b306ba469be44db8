-- uses: movements
SELECT product_id,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90'
            WHEN age <= 365 THEN '91-365' ELSE '366+' END AS age_band,
       sum(remaining)::BIGINT AS units,
       round(sum(remaining::BIGINT * unit_cost::DECIMAL(38, 4)), 2) AS stock_value
FROM (
    SELECT product_key, DATE '2024-12-29' - day AS age,
           least(produced, sum(produced) OVER (PARTITION BY product_key ORDER BY day, id)
                           - sum(ordered) OVER (PARTITION BY product_key)) AS remaining
    FROM movements
    WHERE day <= DATE '2024-12-29' AND produced + ordered > 0
)
JOIN wh_products USING (product_key)
WHERE remaining > 0
GROUP BY ALL
