-- uses: regional_lines
SELECT coalesce(region_id::VARCHAR, 'all') AS region_label,
       coalesce(strftime(order_date, '%Y-%m'), 'all') AS month_label,
       sum(quantity)::BIGINT AS ordered,
       round(sum(amount), 2) AS revenue,
       count(DISTINCT order_no) AS order_count
FROM regional_lines
GROUP BY CUBE (region_id, strftime(order_date, '%Y-%m'))
HAVING count(*) > 0
