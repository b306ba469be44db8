-- uses: regional_lines
SELECT region_id, date_trunc('week', order_date)::DATE AS week_start, count(*) AS line_count,
       sum(quantity)::BIGINT AS ordered, round(sum(amount), 2) AS revenue
FROM regional_lines
GROUP BY ALL
