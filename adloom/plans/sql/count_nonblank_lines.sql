-- Equivalent SQL (DuckDB): non-blank measure lines.
SELECT count(*) AS line_count FROM measure_lines WHERE regexp_matches(line, '[^\x00-\x20]') HAVING count(*) > 0
