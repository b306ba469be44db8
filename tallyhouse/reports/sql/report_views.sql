-- uses: quantity_by_region, negative_stock_alert
SELECT region_name,
       count(*) AS products,
       sum(ordered)::BIGINT AS ordered,
       count(stock) AS short_products,
       coalesce(sum(ordered) FILTER (stock IS NOT NULL), 0)::BIGINT AS short_ordered
FROM quantity_by_region LEFT JOIN negative_stock_alert USING (product_id)
GROUP BY region_name
