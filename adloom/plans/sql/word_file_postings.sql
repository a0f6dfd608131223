-- Equivalent SQL (DuckDB): occurrences of each word per prose file.
SELECT word, file, count(*) AS n FROM (
    SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word, regexp_extract(file, '[^/]*$') AS file
    FROM prose_lines)
GROUP BY word, file
