-- Equivalent SQL (DuckDB): trimmed label and features of lines with a tab.
WITH p AS (
    SELECT file, "offset", regexp_replace(substr(line, 1, instr(line, chr(9)) - 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS label,
           regexp_replace(substr(line, instr(line, chr(9)) + 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS features
    FROM labelled_lines WHERE instr(line, chr(9)) > 0
)
SELECT label, features FROM p
