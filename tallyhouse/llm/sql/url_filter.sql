WITH parts AS (
    SELECT page_id,
           translate(
               regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           ) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), spellings AS (
    SELECT *, true AS as_written, host AS site, path AS place FROM parts
    UNION ALL
    SELECT *, false, regexp_replace(host, '(?s)^.*@|(\.?:[0-9]*|\.)$', '', 'g'), if(path = '', '/', path) FROM parts
), rules (domain, prefix, ruling) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
)
SELECT page_id, host, path,
       arg_max(domain || prefix, length(domain || prefix)) FILTER (as_written) AS rule,
       coalesce(
           arg_max(ruling, length(domain || prefix)) FILTER (as_written),
           arg_max(ruling, length(domain || prefix)),
           'allow'
       ) AS verdict
FROM spellings LEFT JOIN rules ON ends_with('.' || site, '.' || domain) AND starts_with(place, prefix)
GROUP BY ALL
