-- Equivalent SQL (DuckDB): malformed LIBSVM-style lines.
WITH p AS (
    SELECT file, "offset", regexp_replace(substr(line, 1, instr(line, chr(9)) - 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS label,
           regexp_replace(substr(line, instr(line, chr(9)) + 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS features
    FROM labelled_lines
)
, q AS (
    SELECT file, "offset", label, features, instr(line, chr(9)) > 0 AS has_tab,
           CASE WHEN features = '' THEN [] ELSE regexp_split_to_array(features, ' +') END AS pairs
    FROM p JOIN labelled_lines USING (file, "offset")
), r AS (
    SELECT file, "offset", CASE
        WHEN NOT has_tab THEN 'no_tab'
        WHEN label NOT IN ('0', '1') THEN 'bad_label'
        WHEN len(list_filter(pairs, lambda x: NOT regexp_full_match(x, '[0-9]+:-?[0-9]+'))) > 0 THEN 'bad_pair'
        WHEN len(pairs) >= 2 AND len(list_filter(range(2, len(pairs) + 1), lambda i:
             CAST(split_part(pairs[i], ':', 1) AS HUGEINT) <= CAST(split_part(pairs[i - 1], ':', 1) AS HUGEINT))) > 0
             THEN 'order'
    END AS reason FROM q
)
SELECT file, "offset", reason FROM r WHERE reason IS NOT NULL
