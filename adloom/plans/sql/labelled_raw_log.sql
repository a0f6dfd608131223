-- Equivalent SQL (DuckDB): one labelled raw line per impression tracker.
WITH i AS (
    SELECT line, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN [] ELSE string_split(rtrim(line, ','), ',') END AS f FROM impression_log WHERE NOT contains(line, 'accountId')
), c AS (
    SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN [] ELSE string_split(rtrim(line, ','), ',') END AS f FROM click_log
), keys AS (SELECT DISTINCT regexp_replace(f[19], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS k FROM c WHERE len(f) >= 19),
per AS (SELECT regexp_replace(f[19], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tracker_id, max(line) AS line FROM i WHERE len(f) >= 19 GROUP BY 1)
SELECT tracker_id, line, CAST(CASE WHEN k IS NULL THEN 0 ELSE 1 END AS INTEGER) AS label
FROM per LEFT JOIN keys ON per.tracker_id = keys.k
