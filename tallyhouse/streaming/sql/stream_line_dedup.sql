-- uses: typed_lines
SELECT DISTINCT order_no, order_date, reseller_id, region_id, product_id, quantity, unit_price
FROM typed_lines
WHERE value_fault IS NULL
