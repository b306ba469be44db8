-- uses: all_products
SELECT source_id AS production_id, product_key, quantity::INTEGER AS quantity, production_date
FROM judged_master JOIN all_products ON product_id = parent_id
WHERE table_name = 'production' AND outcome = 'kept'
