-- uses: regional_lines
SELECT line_key, order_no, order_date, reseller_id, reseller_name, region_id, region_name, product_id, product_name,
       quantity, unit_price, amount
FROM regional_lines JOIN wh_products USING (product_key)
