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
, c AS (
    SELECT lower(regexp_replace(f[19], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS tracker_id, CASE WHEN regexp_full_match(regexp_replace(f[21], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]{1,18}') THEN CAST(regexp_replace(f[21], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS t FROM clk
    WHERE len(f) >= 21 AND NOT contains(line, 'accountId')
      AND lower(regexp_replace(f[19], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) <> '' AND CASE WHEN regexp_full_match(regexp_replace(f[21], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]{1,18}') THEN CAST(regexp_replace(f[21], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END IS NOT NULL
), ranked AS (
    SELECT tracker_id, t, count(*) OVER (PARTITION BY tracker_id) AS clicks,
           row_number() OVER (PARTITION BY tracker_id ORDER BY t) AS rn
    FROM c
)
SELECT tracker_id, clicks, min(t) FILTER (WHERE rn = 1) AS first_click_ms, min(t) FILTER (WHERE rn = 2) AS second_click_ms,
       min(t) FILTER (WHERE rn = 2) - min(t) FILTER (WHERE rn = 1) AS gap_ms
FROM ranked WHERE clicks >= 2 GROUP BY tracker_id, clicks
