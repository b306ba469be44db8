-- uses: stock_on_hand
SELECT row_number() OVER (ORDER BY product_id) AS position,
       concat_ws(';',
           product_id,
           if(regexp_matches(product_name, '[;"\r\n]'), '"' || replace(product_name, '"', '""') || '"', product_name),
           produced, ordered, stock
       ) AS record
FROM stock_on_hand
