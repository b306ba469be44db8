-- uses: file_cells, file_headers
WITH shapes AS (
    SELECT file_name, max(record) AS records, max(field) > max(field) FILTER (record = 0) AS has_long_record
    FROM file_cells
    GROUP BY file_name
), layouts AS (
    SELECT file_name, list(resolved_name) AS names FROM file_headers GROUP BY file_name
), checked AS (
    SELECT *, list_filter(['order_date', 'order_no', 'product_id', 'quantity', 'reseller_id', 'unit_price'],
                          lambda name: NOT list_contains(names, name)) AS missing
    FROM inbox_files LEFT JOIN shapes USING (file_name) LEFT JOIN layouts USING (file_name)
)
SELECT file_name,
       CASE
           WHEN lower(file_name) NOT LIKE '%.csv' THEN 'ignored'
           WHEN names IS NULL OR has_long_record THEN 'file_unreadable'
           WHEN list_unique(names) < len(names) THEN 'ambiguous_columns'
           WHEN len(missing) > 0 THEN 'missing_columns'
           ELSE 'file_read'
       END AS verdict,
       CASE WHEN verdict = 'file_read' THEN records END AS data_rows,
       CASE WHEN verdict = 'missing_columns' THEN array_to_string(missing, ',') END AS missing_names
FROM checked
