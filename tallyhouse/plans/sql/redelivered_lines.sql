SELECT *, turn > 1 AS sees_source FROM (SELECT *, [] AS extras, unnest([1, 2, 3]) AS turn FROM order_feed)
