-- uses: regional_lines
SELECT region_id, region_name, round(sum(amount), 2) AS revenue, count(DISTINCT order_no) AS order_count
FROM regional_lines
GROUP BY ALL
