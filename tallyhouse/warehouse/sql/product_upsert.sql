-- uses: typed_master
SELECT coalesce(product_key, (SELECT coalesce(max(product_key), 0) FROM wh_products)
                             + row_number() OVER (PARTITION BY product_key ORDER BY product_id)) AS product_key,
       product_id,
       coalesce(name, product_name) AS product_name,
       coalesce(cost, unit_cost) AS unit_cost,
       CASE
           WHEN product_key IS NULL THEN 'inserted'
           WHEN name <> product_name OR cost <> unit_cost THEN 'updated'
           ELSE 'unchanged'
       END AS action
FROM wh_products FULL JOIN (
    SELECT source_id AS product_id, name, unit_cost AS cost
    FROM typed_master
    WHERE table_name = 'products' AND length(name) BETWEEN 1 AND 50 AND unit_cost >= 0
) USING (product_id)
