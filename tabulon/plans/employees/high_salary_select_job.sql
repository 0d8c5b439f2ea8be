WITH tokens AS (
    SELECT line_id,
           [regexp_replace(p, '^[\x00- ]+|[\x00- ]+$', '', 'g') FOR p IN string_split(line, '|') IF p <> ''] AS t
    FROM employee_lines
),
selected AS (
    SELECT t[1] AS emp_id, if(regexp_full_match(t[3], '[+-]?\d+'), try_cast(t[3] AS BIGINT), NULL) AS salary
    FROM tokens
    WHERE len(t) >= 4 AND salary >= 3500000
)
SELECT *, emp_id || '|' || salary || chr(9) AS out_line
FROM selected
