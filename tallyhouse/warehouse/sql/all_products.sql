-- uses: load_products
SELECT * FROM wh_products UNION ALL SELECT * FROM load_products
