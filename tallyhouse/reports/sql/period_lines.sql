-- uses: regional_lines
SELECT '2024-03-01_2024-09-30' AS period, * FROM regional_lines WHERE order_date BETWEEN '2024-03-01' AND '2024-09-30'
UNION ALL SELECT 'sup_2024-10-01', * FROM regional_lines WHERE order_date >= '2024-10-01'
UNION ALL SELECT 'inf_2023-06-30', * FROM regional_lines WHERE order_date <= '2023-06-30'
