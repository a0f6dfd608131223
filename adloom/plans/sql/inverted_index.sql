-- Equivalent SQL (DuckDB): comma token to the file of every occurrence, sorted.
WITH lines AS (
    SELECT file, line FROM subscriber_lines UNION ALL SELECT file, line FROM delivery_lines
    UNION ALL SELECT file, line FROM status_codes
)
SELECT token, list(fname ORDER BY fname) AS files FROM (
    SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN [] ELSE string_split(rtrim(line, ','), ',') END) AS token, regexp_extract(file, '[^/]*$') AS fname FROM lines)
GROUP BY token
