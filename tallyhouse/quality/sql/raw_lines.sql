-- The feed as a single batch. Other inputs have several turns, or extra fields, or no new master data.
SELECT *, [] AS extras, 1 AS turn, true AS sees_source FROM order_feed
