-- uses: file_cells
SELECT file_name, field, raw_name,
       CASE
           WHEN name IN ('cmd', 'commande_num', 'commande_numero', 'num_cmd', 'num_commande', 'numero_commande',
                         'numero_de_commande', 'n°_commande', 'order_number') THEN 'order_no'
           WHEN name IN ('commande_date', 'date', 'date_commande', 'date_de_commande') THEN 'order_date'
           WHEN name IN ('id_revendeur', 'revendeur', 'revendeur_id') THEN 'reseller_id'
           WHEN name IN ('id_region', 'region', 'zone') THEN 'region_id'
           WHEN name IN ('article', 'article_id', 'id_pdt', 'id_produit', 'produit', 'produit_id') THEN 'product_id'
           WHEN name IN ('qte', 'qty', 'quantite') THEN 'quantity'
           WHEN name IN ('prix', 'prix_unitaire', 'pu', 'unit_cost') THEN 'unit_price'
           ELSE name
       END AS resolved_name,
       resolved_name IN ('order_no', 'order_date', 'reseller_id', 'region_id', 'product_id', 'quantity', 'unit_price')
           AS is_known
FROM (
    SELECT file_name, field, value AS raw_name,
           regexp_replace(value, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped,
           replace(lower(strip_accents(stripped)), ' ', '_') AS name
    FROM file_cells
    WHERE record = 0
)
