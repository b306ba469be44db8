-- uses: redelivered_lines as raw_lines, judged_lines
SELECT turn AS run_no, outcome, count(*) AS row_count FROM judged_lines GROUP BY ALL
