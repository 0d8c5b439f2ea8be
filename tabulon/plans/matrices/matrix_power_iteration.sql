WITH RECURSIVE a AS (
    SELECT i, j, sum(v) AS v FROM matrix_cells WHERE matrix_name = 'a' GROUP BY i, j HAVING sum(v) <> 0
),
indices AS (
    SELECT i FROM a UNION SELECT j FROM a
),
m AS (
    SELECT i, j, abs(v) AS v FROM a UNION ALL SELECT i, i, 0 FROM indices
),
u(step, i, weight, growth) AS (
    SELECT 0, i, 1::DOUBLE, 0::DOUBLE FROM indices
    UNION ALL
    SELECT step + 1, i, if(w = 0, 0, w / max(w) OVER ()), max(w) OVER ()
    FROM (SELECT step, m.i, sum(v * weight) AS w FROM m JOIN u ON u.i = m.j WHERE step < 10 GROUP BY ALL)
)
SELECT i, weight, growth
FROM u
WHERE step = 10
