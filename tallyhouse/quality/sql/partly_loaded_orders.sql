-- uses: judged_lines
SELECT order_no,
       count(*) FILTER (outcome = 'kept') AS kept_lines,
       count(*) FILTER (outcome <> 'kept') AS faulty_lines,
       count(*) FILTER (NOT is_replaced) AS unreplaced_lines,
       round(sum(units * unit_price::DECIMAL(38, 4)) FILTER (outcome = 'kept'), 2) AS kept_amount
FROM (
    SELECT *, bool_or(outcome = 'kept') OVER (PARTITION BY order_no, product_id) AS is_replaced
    FROM judged_lines
    WHERE order_no IS NOT NULL AND outcome NOT IN ('duplicate_row', 'already_loaded')
)
GROUP BY order_no
HAVING kept_lines > 0 AND faulty_lines > 0
