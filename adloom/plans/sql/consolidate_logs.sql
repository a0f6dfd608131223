-- Equivalent SQL (DuckDB): validated impression and click lines tagged by origin.
WITH i AS (
    SELECT line, list_transform(string_split(array_to_string(list_transform(string_split(line, '"'),
               lambda s, i: CASE WHEN (len(string_split(line, '"')) - i) % 2 = 0 THEN s ELSE replace(s, ',', chr(1)) END), '"'), ','),
               lambda x: replace(x, chr(1), ',')) AS f FROM impression_log
), c AS (
    SELECT line, list_transform(string_split(array_to_string(list_transform(string_split(line, '"'),
               lambda s, i: CASE WHEN (len(string_split(line, '"')) - i) % 2 = 0 THEN s ELSE replace(s, ',', chr(1)) END), '"'), ','),
               lambda x: replace(x, chr(1), ',')) AS f FROM click_log
)
SELECT 'impression' AS source, regexp_replace(f[19], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tracker_id, line FROM i WHERE NOT contains(line, 'accountId') AND len(f) >= 32
UNION ALL
SELECT 'click' AS source, regexp_replace(f[19], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tracker_id, line FROM c WHERE len(f) >= 19
