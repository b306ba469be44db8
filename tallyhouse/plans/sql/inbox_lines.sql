-- uses: file_rows
SELECT * REPLACE (
           list_filter(
               list_transform(
                   coalesce(extras, []),
                   lambda cell: {
                       name: cell.name,
                       value: regexp_replace(cell.value, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
                   }
               ),
               lambda cell: cell.value NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None')
           ).list_transform(lambda cell: [cell.name, lower(cell.value)]) AS extras
       ),
       1 AS turn, true AS sees_source
FROM file_rows
