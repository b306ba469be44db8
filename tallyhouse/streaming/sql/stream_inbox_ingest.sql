-- uses: file_rows
SELECT file_name, verdict, count(source_row) AS staged_rows, count(DISTINCT order_no) AS order_numbers
FROM inbox_file_verdicts LEFT JOIN file_rows ON source_file = file_name
WHERE verdict <> 'ignored'
GROUP BY ALL
