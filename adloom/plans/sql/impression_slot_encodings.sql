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
SELECT file, "offset",
    [CASE WHEN regexp_replace(f[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN ('slp') THEN 1 ELSE 0 END, CASE WHEN regexp_replace(f[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN ('clp') THEN 1 ELSE 0 END, CASE WHEN regexp_replace(f[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN ('pdp') THEN 1 ELSE 0 END] AS page_slots,
    [CASE WHEN regexp_replace(f[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN ('101') THEN 1 ELSE 0 END, CASE WHEN regexp_replace(f[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN ('102') THEN 1 ELSE 0 END, CASE WHEN regexp_replace(f[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN ('103', '104', '105') THEN 1 ELSE 0 END] AS platform_slots,
    [CASE WHEN regexp_replace(f[16], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN ('similar_ad') THEN 1 ELSE 0 END, CASE WHEN regexp_replace(f[16], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN ('search_ad') THEN 1 ELSE 0 END, CASE WHEN regexp_replace(f[16], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN ('retargeted_ad') THEN 1 ELSE 0 END] AS adtype_slots,
    CASE WHEN regexp_replace(f[28], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' THEN NULL WHEN lower(regexp_replace(f[28], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) = 'true' THEN [1, 0] ELSE [0, 1] END AS sdplus_slots
FROM valid
