-- uses: judged_lines
SELECT source_file, source_row, outcome, CASE WHEN outcome = 'unknown_reference' THEN unknown END AS unknown_column
FROM judged_lines
