-- Equivalent SQL (DuckDB) over the line tables impression_log and click_log.
-- Fields: split at commas followed by an even number of quotes, done by splitting at
-- quote characters and protecting commas inside quoted segments.
WITH imp AS (
    SELECT file, "offset", line,
           list_transform(string_split(array_to_string(list_transform(string_split(line, '"'),
               lambda s, i: CASE WHEN (len(string_split(line, '"')) - i) % 2 = 0 THEN s ELSE replace(s, ',', chr(1)) END), '"'), ','),
               lambda x: replace(x, chr(1), ',')) AS f
    FROM impression_log
),
valid AS (
    SELECT *, regexp_replace(f[19], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tr FROM imp
    WHERE NOT contains(line, 'accountId') AND len(f) >= 32
),
clk AS (
    SELECT file, "offset", line,
           list_transform(string_split(array_to_string(list_transform(string_split(line, '"'),
               lambda s, i: CASE WHEN (len(string_split(line, '"')) - i) % 2 = 0 THEN s ELSE replace(s, ',', chr(1)) END), '"'), ','),
               lambda x: replace(x, chr(1), ',')) AS f
    FROM click_log
),
clicks AS (SELECT *, regexp_replace(f[19], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tr FROM clk WHERE len(f) >= 19),
strict_keys AS (SELECT DISTINCT tr AS k FROM clicks),
loose_keys AS (SELECT DISTINCT lower(tr) AS k FROM clicks)
SELECT lower(regexp_replace(f[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS pagetype, regexp_replace(f[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS site, lower(regexp_replace(f[16], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS ad_type,
    count(*) AS impressions, CAST(sum(CASE WHEN k IS NULL THEN 0 ELSE 1 END) AS BIGINT) AS clicked,
    sum(CASE WHEN k IS NULL THEN 0 ELSE 1 END) / count(*) AS ctr
FROM valid LEFT JOIN loose_keys ON lower(valid.tr) = loose_keys.k
GROUP BY 1, 2, 3
