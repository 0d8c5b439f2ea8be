SELECT emp_id, salary, row_number() OVER (ORDER BY salary DESC, emp_id) AS place,
       rank() OVER (ORDER BY salary DESC) AS pay_rank, cume_dist() OVER (ORDER BY salary) AS share_at_or_below
FROM (SELECT emp_id, max(salary) AS salary FROM employees WHERE salary IS NOT NULL GROUP BY emp_id)
