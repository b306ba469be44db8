SELECT 'regions' AS table_name, region_id AS source_id, region_name AS name FROM wh_regions
UNION ALL BY NAME
SELECT 'resellers' AS table_name, reseller_id AS source_id, reseller_name AS name, region_id AS parent_id
FROM wh_resellers
UNION ALL BY NAME
SELECT 'products' AS table_name, product_id AS source_id, product_name AS name, unit_cost FROM wh_products
UNION ALL BY NAME
SELECT 'production' AS table_name, production_id AS source_id, product_id AS parent_id, quantity, production_date
FROM wh_production LEFT JOIN wh_products USING (product_key)
