SELECT emp_id, count(salary) AS n_records, min(salary) AS lowest_salary, max(salary) AS highest_salary,
       count(DISTINCT salary >= 3500000) = 2 AS straddles_threshold
FROM employees
GROUP BY emp_id
HAVING count(DISTINCT salary) > 1
