-- uses: inbox_file_verdicts
SELECT file_name AS source_file, record AS source_row, delivered_at,
       max(nullif(value, '')) FILTER (resolved_name = 'order_no') AS order_no,
       max(nullif(value, '')) FILTER (resolved_name = 'order_date') AS order_date,
       max(nullif(value, '')) FILTER (resolved_name = 'reseller_id') AS reseller_id,
       max(nullif(value, '')) FILTER (resolved_name = 'region_id') AS region_id,
       max(nullif(value, '')) FILTER (resolved_name = 'product_id') AS product_id,
       max(nullif(value, '')) FILTER (resolved_name = 'quantity') AS quantity,
       max(nullif(value, '')) FILTER (resolved_name = 'unit_price') AS unit_price,
       list({name: resolved_name, value: value} ORDER BY resolved_name) FILTER (NOT is_known AND value <> '') AS extras
FROM file_cells JOIN file_headers USING (file_name, field) JOIN inbox_file_verdicts USING (file_name)
WHERE verdict = 'file_read' AND record > 0
GROUP BY ALL
