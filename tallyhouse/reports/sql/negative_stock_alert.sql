-- uses: stock_on_hand
SELECT product_id, product_name, stock FROM stock_on_hand WHERE stock < 0
