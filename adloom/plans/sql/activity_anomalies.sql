-- Equivalent SQL (DuckDB): users without one START followed by one STOP.
WITH a AS (SELECT string_split(line, ',') AS f FROM activity_lines),
p AS (SELECT f[1] AS "user", regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS event, CAST(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) AS t FROM a
      WHERE len(f) >= 3 AND regexp_full_match(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]{1,18}'))
SELECT "user", count(*) AS events,
    count(*) FILTER (WHERE event = 'START') AS starts, count(*) FILTER (WHERE event = 'STOP') AS stops,
    coalesce(min(t) FILTER (WHERE event = 'STOP') < min(t) FILTER (WHERE event = 'START'), false) AS "reversed"
FROM p GROUP BY "user"
HAVING NOT (count(*) = 2 AND count(*) FILTER (WHERE event = 'START') = 1 AND count(*) FILTER (WHERE event = 'STOP') = 1
            AND max(t) FILTER (WHERE event = 'START') <= min(t) FILTER (WHERE event = 'STOP'))
