-- uses: typed_lines
WITH delivered AS (
    SELECT DISTINCT reseller_id, date_trunc('week', delivered_at)::DATE AS week
    FROM typed_lines SEMI JOIN wh_resellers USING (reseller_id)
), last_week AS (
    SELECT date_trunc('week', max(delivered_at))::DATE FROM order_feed
), missed AS (
    SELECT reseller_id, unnest(generate_series(min(week), (FROM last_week), INTERVAL 7 DAY))::DATE AS week
    FROM delivered
    GROUP BY reseller_id
    EXCEPT
    SELECT * FROM delivered
)
SELECT reseller_id, min(week) AS first_week, count(*)::INTEGER AS weeks_missed,
       max(week) = (FROM last_week) AS is_ongoing
FROM (SELECT *, week - 7 * (row_number() OVER (PARTITION BY reseller_id ORDER BY week))::INTEGER AS stretch FROM missed)
GROUP BY reseller_id, stretch
