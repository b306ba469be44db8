SELECT order_no FROM wh_orders
