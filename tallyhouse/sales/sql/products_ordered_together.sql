WITH items AS (
    SELECT order_key, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM wh_order_lines JOIN wh_products USING (product_key)
    GROUP BY order_key, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS order_count,
       order_count * (SELECT count(DISTINCT order_key) FROM items) / (a.baskets * b.baskets) AS lift
FROM items AS a JOIN items AS b ON a.order_key = b.order_key AND a.product_id < b.product_id
GROUP BY product_a, product_b, a.baskets, b.baskets
HAVING order_count >= 3
