SELECT dept_id,
       (row_number() OVER (PARTITION BY dept_id ORDER BY salary DESC, emp_id, emp_info NULLS FIRST))::INT AS place,
       emp_id, salary, emp_info
FROM (SELECT DISTINCT * FROM employees WHERE dept_id IS NOT NULL AND salary IS NOT NULL)
QUALIFY place <= 3
