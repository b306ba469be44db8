-- uses: regional_lines
WITH monthly AS (
    SELECT region_id, date_trunc('month', order_date)::DATE AS month_start, round(sum(amount), 2) AS revenue
    FROM regional_lines
    GROUP BY ALL
), filled AS (
    SELECT region_id, month_start, coalesce(revenue, 0) AS revenue
    FROM (
        SELECT DISTINCT region_id,
               unnest(generate_series(min(month_start) OVER (), max(month_start) OVER (), INTERVAL 1 MONTH))::DATE
                   AS month_start
        FROM monthly
    )
    LEFT JOIN monthly USING (region_id, month_start)
)
SELECT *,
       lag(revenue) OVER by_month AS previous_month,
       lag(revenue, 12) OVER by_month AS previous_year,
       sum(revenue) OVER (PARTITION BY region_id, year(month_start) ORDER BY month_start) AS year_to_date,
       revenue::DOUBLE / nullif(previous_year, 0)::DOUBLE AS year_ratio
FROM filled
WINDOW by_month AS (PARTITION BY region_id ORDER BY month_start)
