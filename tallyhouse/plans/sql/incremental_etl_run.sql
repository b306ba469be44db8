-- uses: inbox_lines as raw_lines, stock_after_load
SELECT * FROM stock_after_load
