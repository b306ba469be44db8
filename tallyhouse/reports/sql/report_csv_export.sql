-- uses: revenue_by_region, revenue_by_region_period
SELECT 'chiffre_affaires_par_region_' || coalesce(period, 'global') || '_2025-12-31_18-30' AS export_name,
       row_number() OVER (PARTITION BY period ORDER BY lower(strip_accents(region_name)), region_id) AS position,
       concat_ws(';',
           region_id,
           if(regexp_matches(region_name, '[;"\r\n]'), '"' || replace(region_name, '"', '""') || '"', region_name),
           replace(revenue::VARCHAR, '.', ','),
           order_count
       ) AS record
FROM (FROM revenue_by_region UNION ALL BY NAME FROM revenue_by_region_period)
