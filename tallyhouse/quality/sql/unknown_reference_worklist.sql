-- uses: judged_lines
SELECT *, (replace(unknown_column, '_id', 's'), unknown_id) IN (SELECT (table_name, source_id) FROM source_master)
              AS in_source
FROM (
    SELECT unknown AS unknown_column,
           if(unknown = 'reseller_id', reseller_id, product_id) AS unknown_id,
           count(*) AS line_count,
           count(DISTINCT order_no) AS order_count,
           count(DISTINCT source_file) AS file_count,
           min(delivered_at)::DATE AS first_delivered
    FROM judged_lines
    WHERE outcome = 'unknown_reference'
    GROUP BY ALL
)
