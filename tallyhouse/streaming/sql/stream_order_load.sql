-- uses: delivered_lines as raw_lines, judged_lines
SELECT order_no, count(DISTINCT (order_date, reseller_id)) AS header_count, count(*) AS line_count,
       sum(units)::BIGINT AS ordered, sum(units * unit_price::DECIMAL(38, 4)) AS amount
FROM judged_lines
WHERE outcome = 'kept'
GROUP BY order_no
