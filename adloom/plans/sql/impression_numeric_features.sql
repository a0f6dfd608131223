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
    CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)') THEN CAST(CAST(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) AS DOUBLE) END) IS NULL THEN NULL WHEN isnan((CASE WHEN regexp_full_match(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)') THEN CAST(CAST(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) AS DOUBLE) END)) THEN 0 WHEN (CASE WHEN regexp_full_match(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)') THEN CAST(CAST(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) AS DOUBLE) END) >= 2147483647 THEN 2147483647 WHEN (CASE WHEN regexp_full_match(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)') THEN CAST(CAST(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) AS DOUBLE) END) <= -2147483648 THEN -2147483648 ELSE CAST(trunc((CASE WHEN regexp_full_match(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)') THEN CAST(CAST(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) AS DOUBLE) END)) AS INTEGER) END AS account,
    CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(f[22], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)') THEN CAST(CAST(regexp_replace(f[22], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) AS DOUBLE) END) IS NULL THEN NULL WHEN isnan((CASE WHEN regexp_full_match(regexp_replace(f[22], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)') THEN CAST(CAST(regexp_replace(f[22], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) AS DOUBLE) END)) THEN 0 WHEN (CASE WHEN regexp_full_match(regexp_replace(f[22], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)') THEN CAST(CAST(regexp_replace(f[22], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) AS DOUBLE) END) >= 2147483647 THEN 2147483647 WHEN (CASE WHEN regexp_full_match(regexp_replace(f[22], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)') THEN CAST(CAST(regexp_replace(f[22], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) AS DOUBLE) END) <= -2147483648 THEN -2147483648 ELSE CAST(trunc((CASE WHEN regexp_full_match(regexp_replace(f[22], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)') THEN CAST(CAST(regexp_replace(f[22], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) AS DOUBLE) END)) AS INTEGER) END AS relevancy,
    CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(f[25], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)') THEN CAST(CAST(regexp_replace(f[25], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) AS DOUBLE) END) IS NULL THEN NULL WHEN isnan((CASE WHEN regexp_full_match(regexp_replace(f[25], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)') THEN CAST(CAST(regexp_replace(f[25], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) AS DOUBLE) END)) THEN 0 WHEN (CASE WHEN regexp_full_match(regexp_replace(f[25], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)') THEN CAST(CAST(regexp_replace(f[25], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) AS DOUBLE) END) >= 2147483647 THEN 2147483647 WHEN (CASE WHEN regexp_full_match(regexp_replace(f[25], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)') THEN CAST(CAST(regexp_replace(f[25], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) AS DOUBLE) END) <= -2147483648 THEN -2147483648 ELSE CAST(trunc((CASE WHEN regexp_full_match(regexp_replace(f[25], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)') THEN CAST(CAST(regexp_replace(f[25], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) AS DOUBLE) END)) AS INTEGER) END AS price,
    CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(f[26], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)') THEN CAST(CAST(regexp_replace(f[26], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) AS DOUBLE) END) IS NULL THEN NULL WHEN isnan((CASE WHEN regexp_full_match(regexp_replace(f[26], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)') THEN CAST(CAST(regexp_replace(f[26], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) AS DOUBLE) END)) THEN 0 WHEN (CASE WHEN regexp_full_match(regexp_replace(f[26], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)') THEN CAST(CAST(regexp_replace(f[26], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) AS DOUBLE) END) >= 2147483647 THEN 2147483647 WHEN (CASE WHEN regexp_full_match(regexp_replace(f[26], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)') THEN CAST(CAST(regexp_replace(f[26], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) AS DOUBLE) END) <= -2147483648 THEN -2147483648 ELSE CAST(trunc((CASE WHEN regexp_full_match(regexp_replace(f[26], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)') THEN CAST(CAST(regexp_replace(f[26], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) AS DOUBLE) END)) AS INTEGER) END AS rating,
    CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(f[27], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)') THEN CAST(CAST(regexp_replace(f[27], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) AS DOUBLE) END) IS NULL THEN NULL WHEN isnan((CASE WHEN regexp_full_match(regexp_replace(f[27], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)') THEN CAST(CAST(regexp_replace(f[27], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) AS DOUBLE) END)) THEN 0 WHEN (CASE WHEN regexp_full_match(regexp_replace(f[27], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)') THEN CAST(CAST(regexp_replace(f[27], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) AS DOUBLE) END) >= 2147483647 THEN 2147483647 WHEN (CASE WHEN regexp_full_match(regexp_replace(f[27], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)') THEN CAST(CAST(regexp_replace(f[27], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) AS DOUBLE) END) <= -2147483648 THEN -2147483648 ELSE CAST(trunc((CASE WHEN regexp_full_match(regexp_replace(f[27], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)') THEN CAST(CAST(regexp_replace(f[27], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) AS DOUBLE) END)) AS INTEGER) END AS discount,
    CAST(hour(epoch_ms(CASE WHEN regexp_full_match(regexp_replace(f[21], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]{1,18}') THEN CAST(regexp_replace(f[21], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END)) AS INTEGER) AS hour,
    CAST(dayofweek(epoch_ms(CASE WHEN regexp_full_match(regexp_replace(f[21], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]{1,18}') THEN CAST(regexp_replace(f[21], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END)) + 1 AS INTEGER) AS weekday
FROM valid
