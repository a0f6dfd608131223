-- Equivalent SQL (DuckDB): distinct measure lines whose amount is at most 20 or NaN.
WITH m AS (SELECT line, string_split(line, chr(9)) AS f FROM measure_lines WHERE regexp_matches(line, '[^\x00-\x20]')),
p AS (SELECT line, len(f) AS n, regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS a FROM m)
SELECT line, count(*) AS n FROM p
WHERE n >= 3 AND regexp_full_match(a, '(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN)')
  AND (a LIKE '%NaN' OR TRY_CAST(a AS DOUBLE) <= 20)
GROUP BY line
