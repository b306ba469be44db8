-- uses: typed_lines
SELECT window_start, count(*) AS row_count, count(value_fault) AS faulty_rows, faulty_rows / row_count AS fault_rate
FROM (
    SELECT date_trunc('week', delivered_at)::DATE - unnest([0, 7, 14, 21]) AS window_start, value_fault
    FROM typed_lines
)
GROUP BY window_start
