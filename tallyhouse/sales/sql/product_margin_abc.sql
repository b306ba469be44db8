SELECT product_id, round(amount, 2) AS revenue, round(gain, 2) AS margin, lines_below_cost,
       row_number() OVER ranking AS position,
       CASE
           WHEN 100 * (sum(amount) OVER ranking - amount) < 80 * sum(amount) OVER () THEN 'A'
           WHEN 100 * (sum(amount) OVER ranking - amount) < 95 * sum(amount) OVER () THEN 'B'
           ELSE 'C'
       END AS abc_class
FROM (
    SELECT product_id,
           sum(quantity * unit_price::DECIMAL(38, 4)) AS amount,
           sum(quantity * (unit_price::DECIMAL(38, 4) - unit_cost)) AS gain,
           count(*) FILTER (unit_price < unit_cost) AS lines_below_cost
    FROM wh_order_lines JOIN wh_products USING (product_key)
    GROUP BY product_id
)
WINDOW ranking AS (ORDER BY amount DESC, product_id)
