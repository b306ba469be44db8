-- uses: typed_master, stored_master
SELECT source_id AS product_id, name AS product_name, unit_cost, origin,
       count(*) OVER (PARTITION BY source_id) - 1 AS duplicates
FROM (
    SELECT *, 'source' AS origin FROM typed_master
    UNION ALL BY NAME
    SELECT * REPLACE (lower(regexp_replace(name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS name),
           'warehouse' AS origin
    FROM stored_master
)
WHERE table_name = 'products' AND name <> '' AND unit_cost >= 0
QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY origin) = 1
