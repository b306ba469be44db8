-- uses: typed_lines
SELECT reseller_id,
       count(DISTINCT source_file) AS file_count,
       count(*) AS row_count,
       count(value_fault) AS faulty_rows,
       CASE WHEN home.region_id IS NOT NULL THEN count(line.region_id) - count(*) FILTER (
           regexp_full_match(line.region_id, '[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?')
           AND TRY_CAST(line.region_id AS DECIMAL(38, 18)) = home.region_id
       ) END AS wrong_region_rows,
       median(delivered_at::DATE - order_date) FILTER (value_fault IS NULL) AS median_delay_days
FROM typed_lines AS line LEFT JOIN wh_resellers AS home USING (reseller_id)
WHERE reseller_id IS NOT NULL
GROUP BY reseller_id, home.region_id
