-- uses: load_order_headers
SELECT order_no,
       count(DISTINCT (line.order_date, line.reseller_id)) AS header_count,
       count(DISTINCT line.reseller_id) AS reseller_count,
       count(*) AS line_count,
       winner.order_date AS winning_date,
       winner.reseller_id AS winning_reseller_id,
       count(*) FILTER (line.order_date <> winner.order_date OR line.reseller_id <> winner.reseller_id) AS moved_lines
FROM judged_lines AS line
JOIN (SELECT DISTINCT ON (order_no) * FROM load_order_headers ORDER BY order_key DESC) AS winner USING (order_no)
WHERE outcome = 'kept'
GROUP BY ALL
HAVING header_count > 1
