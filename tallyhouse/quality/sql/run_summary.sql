-- uses: judged_lines
SELECT table_name,
       count(outcome) AS extracted,
       count(*) FILTER (outcome NOT IN ('kept', 'constraint_violation')) AS rejected,
       extracted - rejected AS cleaned,
       count(*) FILTER (outcome = 'constraint_violation') AS refused,
       count(*) FILTER (outcome = 'kept') AS loaded
FROM (SELECT unnest(['regions', 'resellers', 'products', 'production', 'order_feed']) AS table_name)
LEFT JOIN (
    SELECT table_name, outcome FROM judged_master UNION ALL SELECT 'order_feed', outcome FROM judged_lines
) USING (table_name)
GROUP BY table_name
