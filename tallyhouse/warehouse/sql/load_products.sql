-- uses: judged_master
SELECT (SELECT coalesce(max(product_key), 0) FROM wh_products) + row_number() OVER (ORDER BY source_id) AS product_key,
       source_id AS product_id, name AS product_name, unit_cost
FROM judged_master
WHERE table_name = 'products' AND outcome = 'kept'
