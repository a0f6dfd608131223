-- Equivalent SQL (DuckDB): tab tokens, trailing empty tokens dropped.
SELECT token, count(*) AS n FROM (SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, chr(9)) = '' THEN [] ELSE string_split(rtrim(line, chr(9)), chr(9)) END) AS token FROM measure_lines) GROUP BY token
