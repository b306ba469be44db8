-- uses: nothing_stored as stored_master, nothing_stored as stored_orders, inbox_lines as raw_lines, load_order_headers
SELECT region.source_id AS region_id,
       region.name AS region_name,
       round(sum(units * unit_price::DECIMAL(38, 4)), 2) AS revenue,
       count(DISTINCT order_no) AS order_count
FROM kept_lines
JOIN (SELECT order_no, arg_max(reseller_id, order_key) AS buyer FROM load_order_headers GROUP BY ALL) USING (order_no)
JOIN judged_master AS reseller ON reseller.table_name = 'resellers' AND reseller.source_id = buyer
JOIN judged_master AS region ON region.table_name = 'regions' AND region.source_id = reseller.parent_id
GROUP BY ALL
