-- uses: typed_lines
SELECT source_file, source_row, order_no, order_date, reseller_id, region_id, product_id, quantity, unit_price
FROM typed_lines
