-- uses: file_rows
SELECT * EXCLUDE (delivered_at)
         REPLACE (array_to_string(list_transform(extras, lambda cell: cell.name || '=' || cell.value), '|') AS extras)
FROM file_rows
