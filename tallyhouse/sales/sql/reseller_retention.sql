WITH cohorts AS (
    SELECT reseller_id, date_trunc('month', min(order_date))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM wh_orders
    GROUP BY reseller_id
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
       count(DISTINCT reseller_id) AS active_resellers, cohort_size, active_resellers / cohort_size AS retention
FROM wh_orders JOIN cohorts USING (reseller_id)
GROUP BY cohort_month, months_since, cohort_size
