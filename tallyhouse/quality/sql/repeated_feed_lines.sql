-- uses: typed_lines
SELECT source_file, source_row,
       first(source_file) OVER copies AS first_file,
       first(source_row) OVER copies AS first_row,
       row_number() OVER exact_copies > 1 AS is_exact
FROM typed_lines
WHERE value_fault IS DISTINCT FROM 'missing_value'
WINDOW copies AS (
    PARTITION BY order_no, order_date, reseller_id, product_id, quantity, unit_price ORDER BY source_file, source_row
), exact_copies AS (
    PARTITION BY order_no, order_date, reseller_id, product_id, quantity, unit_price, region_id
    ORDER BY source_file, source_row
)
QUALIFY row_number() OVER copies > 1
