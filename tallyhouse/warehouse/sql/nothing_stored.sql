SELECT '' AS table_name, 0 AS source_id, '' AS order_no WHERE false
