-- uses: kept_lines
SELECT (SELECT coalesce(max(order_key), 0) FROM wh_orders) + row_number() OVER (ORDER BY min(place)) AS order_key,
       order_no, order_date, reseller_id
FROM kept_lines
GROUP BY order_no, order_date, reseller_id
