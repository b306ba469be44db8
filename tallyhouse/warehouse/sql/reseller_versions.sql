-- uses: validate_master_data
WITH offered AS (
    SELECT revendeur_id AS reseller_id,
           lower(regexp_replace(revendeur_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS reseller_name, region_id
    FROM src_resellers
), opening AS (
    FROM offered
    WHERE length(reseller_name) BETWEEN 1 AND 50 AND region_id IN (
        SELECT region_id FROM wh_regions
        UNION SELECT source_id FROM validate_master_data WHERE table_name = 'regions' AND outcome = 'kept'
    )
    EXCEPT FROM wh_resellers
)
SELECT reseller_id, 1 AS version, reseller_name, region_id, NULL::DATE AS valid_from,
       CASE WHEN reseller_id IN (SELECT reseller_id FROM opening) OR reseller_id NOT IN (SELECT reseller_id FROM offered)
            THEN DATE '2025-12-31' END AS valid_to
FROM wh_resellers
UNION ALL
SELECT reseller_id, 1 + (reseller_id IN (SELECT reseller_id FROM wh_resellers))::INT, reseller_name, region_id,
       DATE '2025-12-31', NULL
FROM opening
