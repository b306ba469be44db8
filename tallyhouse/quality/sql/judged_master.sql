-- uses: typed_master, extract_master_increment
WITH checked AS (
    SELECT *,
           CASE table_name WHEN 'resellers' THEN 'regions' WHEN 'production' THEN 'products' END AS parent_table,
           CASE
               WHEN name = '' OR (table_name = 'products' AND unit_cost IS NULL)
                    OR (table_name = 'production' AND production_date IS NULL) THEN 'missing_value'
               WHEN unit_cost < 0 OR quantity < 0 THEN 'negative_value'
               WHEN production_date > DATE '2025-12-31' THEN 'future_date'
           END AS value_fault,
           CASE WHEN length(name) > 50 OR quantity > 2147483647 THEN 'constraint_violation' END AS size_fault
    FROM typed_master SEMI JOIN extract_master_increment USING (table_name, source_id)
), parents AS (
    SELECT table_name AS parent_table, source_id AS parent_id, true AS is_known FROM stored_master
    UNION
    SELECT table_name, source_id, true FROM checked WHERE value_fault IS NULL AND size_fault IS NULL
)
SELECT checked.*,
       coalesce(value_fault, CASE WHEN parent_table IS NOT NULL AND is_known IS NULL THEN 'unknown_reference' END,
                size_fault, 'kept') AS outcome
FROM checked LEFT JOIN parents USING (parent_table, parent_id)
