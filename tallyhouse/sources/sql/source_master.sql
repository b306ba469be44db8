SELECT 'regions' AS table_name, region_id AS source_id, region_name AS name FROM src_regions
UNION ALL BY NAME
SELECT 'resellers' AS table_name, revendeur_id AS source_id, revendeur_name AS name, region_id AS parent_id
FROM src_resellers
UNION ALL BY NAME
SELECT 'products' AS table_name, product_id AS source_id, product_name AS name, cout_unitaire AS unit_cost
FROM src_products
UNION ALL BY NAME
SELECT 'production' AS table_name, production_id AS source_id, product_id AS parent_id, quantity,
       date_production AS production_date
FROM src_production
