-- uses: daily_stock_ledger
SELECT calendar.product_id, month_end, coalesce(stock, 0) AS stock,
       round(greatest(stock, 0) * unit_cost::DECIMAL(38, 4), 2) AS stock_value
FROM (
    SELECT *, last_day(unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))) AS month_end
    FROM wh_products
) AS calendar
ASOF LEFT JOIN daily_stock_ledger AS ledger ON calendar.product_id = ledger.product_id AND month_end >= stock_date
