-- uses: raw_lines
WITH cleaned AS (
    SELECT *, list_transform(
        list_transform([order_no, region_id, reseller_id, product_id, quantity, unit_price],
                       lambda raw: regexp_replace(raw, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')),
        lambda cell: CASE WHEN cell NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None')
                          THEN lower(cell) END
    ) AS cells
    FROM raw_lines
), numeric AS (
    SELECT *, list_transform(
        cells, lambda cell: CASE WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?') THEN cell END
    ) AS numbers,
    list_transform(
        list_transform(numbers, lambda number: TRY_CAST(number AS DECIMAL(38, 18))),
        lambda exact: CASE WHEN exact = floor(exact) THEN TRY_CAST(exact AS BIGINT) END
    ) AS ids
    FROM cleaned
), typed AS (
    SELECT * EXCLUDE (cells, numbers, ids) REPLACE (
        cells[1] AS order_no,
        CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d?-\d\d?') AND order_date >= '0001'
             THEN TRY_CAST(order_date AS DATE) END AS order_date,
        ids[3] AS reseller_id,
        cells[2] AS region_id,
        ids[4] AS product_id,
        TRY_CAST(numbers[5] AS DECIMAL(18, 4)) AS quantity,
        TRY_CAST(numbers[6] AS DECIMAL(18, 4)) AS unit_price
    )
    FROM numeric
)
SELECT *, round(quantity)::BIGINT AS units,
       CASE
           WHEN order_no IS NULL OR order_date IS NULL OR reseller_id IS NULL OR product_id IS NULL
                OR quantity IS NULL OR unit_price IS NULL THEN 'missing_value'
           WHEN quantity < 0 OR unit_price < 0 THEN 'negative_value'
           WHEN order_date > DATE '2025-12-31' THEN 'future_date'
       END AS value_fault
FROM typed
