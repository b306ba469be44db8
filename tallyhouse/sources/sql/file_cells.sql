-- Every field of every decodable, well-quoted .csv file. Record 0 is the header.
WITH texts AS (
    SELECT file_name, delivered_at, regexp_replace(try(decode(content)), '^\x{FEFF}', '') || e'\r\n' AS body,
           '(?:"(?:[^"]|"")*")?(?:[^",\n][^,\n]*)?[,\n]' AS token_pattern
    FROM inbox_files
    WHERE lower(file_name) LIKE '%.csv'
), tokens AS (
    SELECT file_name, delivered_at, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (
        SELECT *, regexp_extract_all(body, token_pattern) AS found
        FROM texts
    )
    WHERE array_to_string(found, '') = body
), lined AS (
    SELECT *, regexp_replace(token, '(,|\r?\n)$', '') AS written,
           count(*) FILTER (ends_with(token, e'\n')) OVER earlier AS line
    FROM tokens
    WINDOW earlier AS (PARTITION BY file_name ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), filled AS (
    SELECT *, regexp_extract(written, '(?s)^"((?:[^"]|"")*)"(.*)$', ['inside', 'rest']) AS quoted
    FROM lined
    QUALIFY count(*) OVER (PARTITION BY file_name, line) > 1 OR NOT regexp_full_match(written, ' *')
)
SELECT file_name, delivered_at,
       dense_rank() OVER (PARTITION BY file_name ORDER BY line) - 1 AS record,
       row_number() OVER (PARTITION BY file_name, line ORDER BY place) AS field,
       CASE WHEN starts_with(written, '"') THEN replace(quoted.inside, '""', '"') || quoted.rest
            ELSE written END AS value
FROM filled
