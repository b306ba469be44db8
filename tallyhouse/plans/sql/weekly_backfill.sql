-- uses: weekly_lines as raw_lines, judged_lines
SELECT turn AS week_start,
       count(*) AS extracted,
       count(*) FILTER (outcome = 'already_loaded') AS already_loaded,
       count(*) FILTER (outcome = 'duplicate_row') AS duplicate_rows,
       count(*) FILTER (outcome NOT IN ('already_loaded', 'duplicate_row', 'kept')) AS other_rejected,
       count(*) FILTER (outcome = 'kept') AS lines_loaded,
       count(DISTINCT (order_no, order_date, reseller_id)) FILTER (outcome = 'kept') AS orders_loaded
FROM judged_lines
GROUP BY turn
