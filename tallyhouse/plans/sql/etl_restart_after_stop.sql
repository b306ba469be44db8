-- uses: load_order_lines
SELECT table_name,
       count(*) FILTER (is_old) AS rows_before,
       rows_before AS rows_while_stopped,
       count(is_old) AS rows_after,
       CASE WHEN table_name IN ('production', 'order_lines')
            THEN coalesce(sum(quantity), 0)::BIGINT END AS quantity_after
FROM (SELECT unnest(['regions', 'resellers', 'products', 'production', 'orders', 'order_lines']) AS table_name)
LEFT JOIN (
    SELECT table_name, quantity, true AS is_old FROM stored_master
    UNION ALL SELECT 'orders', NULL, true FROM wh_orders
    UNION ALL SELECT 'order_lines', quantity, true FROM wh_order_lines
    UNION ALL SELECT table_name, quantity, false FROM judged_master WHERE outcome = 'kept'
    UNION ALL SELECT 'orders', NULL, false FROM load_order_headers
    UNION ALL SELECT 'order_lines', quantity, false FROM load_order_lines
) USING (table_name)
GROUP BY table_name
