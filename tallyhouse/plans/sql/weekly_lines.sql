SELECT *, [] AS extras, date_trunc('week', delivered_at)::DATE AS turn, true AS sees_source FROM order_feed
