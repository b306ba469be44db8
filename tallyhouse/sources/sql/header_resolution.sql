-- uses: inbox_file_verdicts
SELECT raw_name, resolved_name, is_known, count(DISTINCT file_name) AS file_count
FROM file_headers JOIN inbox_file_verdicts USING (file_name)
WHERE verdict <> 'file_unreadable'
GROUP BY ALL
