SELECT file_name, first(file_name) OVER copies AS original_name, octet_length(content) AS size_bytes
FROM inbox_files
WHERE octet_length(content) > 0
WINDOW copies AS (PARTITION BY content ORDER BY delivered_at, file_name)
QUALIFY row_number() OVER copies > 1
