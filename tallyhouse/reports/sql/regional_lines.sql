SELECT *, quantity * unit_price::DECIMAL(38, 4) AS amount
FROM wh_order_lines
JOIN wh_orders USING (order_key)
JOIN wh_resellers USING (reseller_id)
JOIN (
    SELECT *, min(region_name) OVER (PARTITION BY lower(strip_accents(region_name))) AS merged_name FROM wh_regions
) USING (region_id)
