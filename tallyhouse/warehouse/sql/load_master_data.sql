-- uses: judged_master
SELECT table_name,
       count(*) FILTER (is_new) AS rows_loaded,
       count(source_id) AS rows_after,
       max(source_id) FILTER (NOT is_new) AS mark_before,
       max(source_id) AS mark_after
FROM (SELECT unnest(['regions', 'resellers', 'products', 'production']) AS table_name)
LEFT JOIN (
    SELECT table_name, source_id, false AS is_new FROM stored_master
    UNION ALL
    SELECT table_name, source_id, true FROM judged_master WHERE outcome = 'kept'
) USING (table_name)
GROUP BY table_name
