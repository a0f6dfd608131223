-- Equivalent SQL (DuckDB): records lacking elements.
WITH l AS (SELECT file, "offset", line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM person_xml),
m AS (
    SELECT *,
        max(CASE WHEN t = '<record>' THEN "offset" END) OVER (PARTITION BY file ORDER BY "offset"
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rs,
        max(CASE WHEN t = '</record>' THEN "offset" END) OVER (PARTITION BY file ORDER BY "offset"
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe
    FROM l
),
e AS (
    SELECT file, rs, "offset",
        CASE WHEN regexp_extract(line, '^\s*<([A-Za-z_][\w.-]*)>.*</[A-Za-z_][\w.-]*>\s*$', 1) <> ''
                  AND regexp_extract(line, '^\s*<([A-Za-z_][\w.-]*)>.*</[A-Za-z_][\w.-]*>\s*$', 1) = regexp_extract(line, '^\s*<[A-Za-z_][\w.-]*>.*</([A-Za-z_][\w.-]*)>\s*$', 1)
             THEN regexp_extract(line, '^\s*<([A-Za-z_][\w.-]*)>.*</[A-Za-z_][\w.-]*>\s*$', 1)
             WHEN regexp_extract(line, '^\s*<([A-Za-z_][\w.-]*)\s*/>\s*$', 1) <> '' THEN regexp_extract(line, '^\s*<([A-Za-z_][\w.-]*)\s*/>\s*$', 1) END AS tag,
        CASE WHEN regexp_extract(line, '^\s*<([A-Za-z_][\w.-]*)>.*</[A-Za-z_][\w.-]*>\s*$', 1) <> '' THEN regexp_extract(line, '^\s*<[A-Za-z_][\w.-]*>(.*)</[A-Za-z_][\w.-]*>\s*$', 1) ELSE '' END AS v
    FROM m WHERE rs IS NOT NULL AND (pe IS NULL OR pe < rs)
),
r AS (
    SELECT file, rs AS "offset",
        arg_min(replace(replace(replace(replace(replace(v, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), "offset") FILTER (WHERE tag = 'id') AS id, count(*) FILTER (WHERE tag = 'id') > 0 AS has_id,
        arg_min(replace(replace(replace(replace(replace(v, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), "offset") FILTER (WHERE tag = 'first_name') AS first_name, count(*) FILTER (WHERE tag = 'first_name') > 0 AS has_first_name,
        arg_min(replace(replace(replace(replace(replace(v, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), "offset") FILTER (WHERE tag = 'last_name') AS last_name, count(*) FILTER (WHERE tag = 'last_name') > 0 AS has_last_name,
        arg_min(replace(replace(replace(replace(replace(v, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), "offset") FILTER (WHERE tag = 'email') AS email, count(*) FILTER (WHERE tag = 'email') > 0 AS has_email,
        arg_min(replace(replace(replace(replace(replace(v, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), "offset") FILTER (WHERE tag = 'gender') AS gender, count(*) FILTER (WHERE tag = 'gender') > 0 AS has_gender,
        arg_min(replace(replace(replace(replace(replace(v, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), "offset") FILTER (WHERE tag = 'ip_address') AS ip_address, count(*) FILTER (WHERE tag = 'ip_address') > 0 AS has_ip_address
    FROM e GROUP BY file, rs
)
SELECT file, "offset", id, missing FROM (SELECT file, "offset", id, list_filter([CASE WHEN NOT has_id THEN 'id' END, CASE WHEN NOT has_first_name THEN 'first_name' END, CASE WHEN NOT has_last_name THEN 'last_name' END, CASE WHEN NOT has_email THEN 'email' END, CASE WHEN NOT has_gender THEN 'gender' END, CASE WHEN NOT has_ip_address THEN 'ip_address' END], lambda x: x IS NOT NULL) AS missing FROM r) WHERE len(missing) > 0
