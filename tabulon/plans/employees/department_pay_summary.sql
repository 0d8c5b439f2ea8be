WITH salaries AS (
    SELECT dept_id, emp_id, max(salary) AS salary
    FROM employees
    WHERE dept_id IS NOT NULL AND salary IS NOT NULL
    GROUP BY ALL
)
SELECT dept_id, count(*) AS n_employees, sum(salary)::BIGINT AS payroll, avg(salary) AS mean_salary,
       median(salary) AS median_salary, count(*) FILTER (salary >= 3500000) AS n_high
FROM salaries
GROUP BY dept_id
