-- uses: typed_master, extract_master_increment
SELECT table_name, source_id, drift, CASE WHEN drift = 'changed' THEN differing END AS changed_fields
FROM (
    SELECT table_name, source_id,
           concat_ws(',',
               CASE WHEN offered.name IS DISTINCT FROM held.name THEN 'name' END,
               CASE WHEN offered.parent_id IS DISTINCT FROM held.parent_id
                    THEN if(table_name = 'resellers', 'region_id', 'product_id') END,
               CASE WHEN offered.production_date IS DISTINCT FROM held.production_date THEN 'production_date' END,
               CASE WHEN offered.quantity IS DISTINCT FROM held.quantity THEN 'quantity' END,
               CASE WHEN offered.unit_cost IS DISTINCT FROM held.unit_cost THEN 'unit_cost' END
           ) AS differing,
           CASE
               WHEN held.source_id IS NULL THEN 'never_loaded'
               WHEN offered.source_id IS NULL THEN 'deleted'
               WHEN differing <> '' THEN 'changed'
           END AS drift
    FROM (FROM typed_master ANTI JOIN extract_master_increment USING (table_name, source_id)) AS offered
    FULL JOIN stored_master AS held USING (table_name, source_id)
)
WHERE drift IS NOT NULL
