-- uses: inbox_lines as raw_lines, judged_lines
SELECT event, source, count(*) AS event_count
FROM (
    SELECT verdict AS event, file_name AS source FROM inbox_file_verdicts
    UNION ALL SELECT outcome, source_file FROM judged_lines
    UNION ALL SELECT outcome, table_name FROM judged_master
    UNION ALL SELECT 'bad_format', source_file FROM judged_lines WHERE order_date IS NULL
    UNION ALL SELECT 'bad_format', source_file FROM judged_lines WHERE quantity IS NULL
    UNION ALL SELECT 'bad_format', source_file FROM judged_lines WHERE unit_price IS NULL
    UNION ALL SELECT 'bad_format', table_name FROM judged_master WHERE table_name = 'products' AND unit_cost IS NULL
    UNION ALL SELECT 'bad_format', table_name FROM judged_master
    WHERE table_name = 'production' AND production_date IS NULL
)
WHERE event NOT IN ('ignored', 'kept')
GROUP BY ALL
