-- uses: judged_lines
SELECT *, row_number() OVER (ORDER BY turn, source_file, source_row) AS place FROM judged_lines WHERE outcome = 'kept'
