SELECT product_id, product_name,
       coalesce(lots.units, 0)::BIGINT AS produced,
       coalesce(lines.units, 0)::BIGINT AS ordered,
       produced - ordered AS stock
FROM wh_products
LEFT JOIN (SELECT product_key, sum(quantity) AS units FROM wh_production GROUP BY ALL) AS lots USING (product_key)
LEFT JOIN (SELECT product_key, sum(quantity) AS units FROM wh_order_lines GROUP BY ALL) AS lines USING (product_key)
