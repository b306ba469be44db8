-- uses: period_lines
SELECT period, merged_name AS region_name, round(sum(amount), 2) AS revenue, count(DISTINCT order_no) AS order_count
FROM period_lines
GROUP BY ALL
