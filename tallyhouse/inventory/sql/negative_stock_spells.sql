-- uses: daily_stock_ledger
SELECT product_id, min(stock_date) AS start_date, recovered_date, min(stock) AS lowest_stock
FROM (
    SELECT *,
           min(stock_date) FILTER (stock >= 0) OVER (PARTITION BY product_id ORDER BY stock_date DESC)
               AS recovered_date
    FROM daily_stock_ledger
)
WHERE stock < 0
GROUP BY ALL
