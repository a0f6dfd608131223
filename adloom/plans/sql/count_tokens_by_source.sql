-- Equivalent SQL (DuckDB): comma token counts per source.
WITH lines AS (
    SELECT 'subscribers' AS source, line FROM subscriber_lines UNION ALL SELECT 'deliveries', line FROM delivery_lines
), per_source AS (
    SELECT token, source, count(*) AS n FROM (SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN [] ELSE string_split(rtrim(line, ','), ',') END) AS token, source FROM lines)
    GROUP BY token, source
)
SELECT token, list(struct_pack(source := source, n := n) ORDER BY source) AS counts FROM per_source GROUP BY token
