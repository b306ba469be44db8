SELECT *, [] AS extras, dense_rank() OVER (ORDER BY delivered_at, source_file) AS turn, true AS sees_source
FROM order_feed
