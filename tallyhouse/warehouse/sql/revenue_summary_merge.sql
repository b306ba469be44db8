-- uses: load_order_lines
SELECT region_id,
       date_trunc('month', order_date)::DATE AS month_start,
       sum(quantity * unit_price::DECIMAL(38, 4)) AS revenue,
       count(DISTINCT order_no) AS order_count,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS action
FROM (SELECT *, false AS is_new FROM wh_order_lines UNION ALL SELECT *, true FROM load_order_lines)
JOIN (SELECT * FROM wh_orders UNION ALL SELECT * FROM load_order_headers) USING (order_key)
JOIN (
    SELECT reseller_id, region_id FROM wh_resellers
    UNION ALL
    SELECT source_id, parent_id FROM judged_master WHERE table_name = 'resellers' AND outcome = 'kept'
) USING (reseller_id)
GROUP BY ALL
