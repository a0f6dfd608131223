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
SELECT regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS campaign, CAST(epoch_ms(CASE WHEN regexp_full_match(regexp_replace(f[21], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]{1,18}') THEN CAST(regexp_replace(f[21], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) AS DATE) AS day,
    count(*) AS clicks, count(DISTINCT CASE WHEN lower(tr) <> '' THEN lower(tr) END) AS trackers,
    CAST(coalesce(sum(CASE WHEN regexp_full_match(regexp_replace(f[22], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(f[22], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(20, 2)) END), 0) AS DOUBLE) AS cost
FROM (SELECT *, regexp_replace(f[19], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tr FROM clk) c
WHERE len(f) >= 22 AND NOT contains(line, 'accountId') AND CASE WHEN regexp_full_match(regexp_replace(f[21], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]{1,18}') THEN CAST(regexp_replace(f[21], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END IS NOT NULL
GROUP BY 1, 2
