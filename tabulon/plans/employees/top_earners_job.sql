WITH tokens AS (
    SELECT line_id,
           [regexp_replace(p, '^[\x00- ]+|[\x00- ]+$', '', 'g') FOR p IN string_split(line, '|') IF p <> ''] AS t
    FROM employee_lines
),
good AS (
    SELECT line_id,
           if(regexp_full_match(t[1], '[+-]?\d+'), try_cast(t[1] AS BIGINT), NULL) AS emp_id, t[2] AS dept_id,
           if(regexp_full_match(t[3], '[+-]?\d+'), try_cast(t[3] AS BIGINT), NULL) AS salary, t[4] AS emp_info
    FROM tokens
    WHERE len(t) >= 4 AND emp_id IS NOT NULL AND salary IS NOT NULL
),
best AS (
    SELECT DISTINCT emp_id, dept_id, salary, emp_info
    FROM good
    ORDER BY salary DESC, emp_id, dept_id, emp_info
    LIMIT 3
)
SELECT (row_number() OVER (ORDER BY salary, emp_id, dept_id, emp_info))::INT AS line_no, *,
       concat_ws('|', emp_id, dept_id, salary, emp_info) AS out_line
FROM best
