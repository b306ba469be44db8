-- uses: source_master
SELECT * REPLACE (
    lower(regexp_replace(name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS name,
    TRY_CAST(unit_cost::VARCHAR AS DECIMAL(18, 4)) AS unit_cost,
    CASE WHEN regexp_full_match(production_date, '\d{4}-\d\d?-\d\d?') AND production_date >= '0001'
         THEN TRY_CAST(production_date AS DATE) END AS production_date
)
FROM source_master
