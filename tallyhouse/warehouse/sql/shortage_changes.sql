-- uses: stock_on_hand, stock_after_load
SELECT product_id, later.product_name, coalesce(earlier.stock, 0) AS stock_before, later.stock AS stock_after,
       CASE
           WHEN stock_before >= 0 THEN 'new'
           WHEN stock_after >= 0 THEN 'resolved'
           WHEN stock_after < stock_before THEN 'deeper'
           ELSE 'eased'
       END AS change
FROM stock_after_load AS later LEFT JOIN stock_on_hand AS earlier USING (product_id)
WHERE (stock_before < 0 OR stock_after < 0) AND stock_before <> stock_after
