-- Equivalent SQL (DuckDB): every title file appended once.
WITH t AS (SELECT file, "offset", line, string_split(line, ',') AS f FROM title_lines),
typed AS (
    SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS year,
        nullif(nullif(f[2], '\N'), '') AS role, nullif(nullif(f[3], '\N'), '') AS p_date,
        nullif(nullif(f[4], '\N'), '') AS profession, nullif(nullif(f[5], '\N'), '') AS name
    FROM t
)
SELECT * FROM typed
