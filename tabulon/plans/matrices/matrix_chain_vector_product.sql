WITH a AS (
    SELECT i, j, sum(v) AS v FROM matrix_cells WHERE matrix_name = 'a' AND v IS NOT NULL GROUP BY i, j
),
b AS (
    SELECT i, j, sum(v) AS v FROM matrix_cells WHERE matrix_name = 'b' AND v IS NOT NULL GROUP BY i, j
),
vec AS (
    SELECT i, j, sum(v) AS v FROM matrix_cells WHERE matrix_name = 'vec' AND v IS NOT NULL GROUP BY i, j
)
SELECT a.i, sum(a.v * b.v * vec.v)::BIGINT AS v
FROM a JOIN b ON a.j = b.i JOIN vec ON b.j = vec.i
GROUP BY a.i
HAVING sum(a.v * b.v * vec.v) <> 0
