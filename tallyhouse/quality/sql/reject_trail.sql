-- uses: typed_lines
WITH cells AS (
    SELECT source_file, source_row, unnest([
        {column_name: 'order_no', raw_value: raw.order_no, absent: typed.order_no IS NULL, out_of_range: false},
        ('order_date', raw.order_date, typed.order_date IS NULL, typed.order_date > DATE '2025-12-31'),
        ('reseller_id', raw.reseller_id, typed.reseller_id IS NULL, false),
        ('product_id', raw.product_id, typed.product_id IS NULL, false),
        ('quantity', raw.quantity, typed.quantity IS NULL, typed.quantity < 0),
        ('unit_price', raw.unit_price, typed.unit_price IS NULL, typed.unit_price < 0)
    ], recursive := true)
    FROM order_feed AS raw JOIN typed_lines AS typed USING (source_file, source_row)
), faults AS (
    SELECT *, 'missing_value' AS reason FROM cells WHERE absent
    UNION ALL
    SELECT *, 'bad_format' FROM cells WHERE absent AND column_name IN ('order_date', 'quantity', 'unit_price')
    UNION ALL
    SELECT *, if(column_name = 'order_date', 'future_date', 'negative_value') FROM cells WHERE out_of_range
)
SELECT source_file, source_row, column_name, reason, raw_value FROM faults
