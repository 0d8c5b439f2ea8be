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
delivery AS (
    FROM good QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY line_id DESC) = 1
),
earlier AS (
    FROM employees
    QUALIFY row_number() OVER (
        PARTITION BY emp_id ORDER BY salary DESC NULLS LAST, dept_id DESC NULLS LAST, emp_info DESC NULLS LAST
    ) = 1
)
SELECT emp_id, d.dept_id, d.salary, d.emp_info, earlier.salary AS old_salary, true AS delivered
FROM delivery d LEFT JOIN earlier USING (emp_id)
UNION ALL
SELECT *, salary, false
FROM earlier ANTI JOIN delivery USING (emp_id)
