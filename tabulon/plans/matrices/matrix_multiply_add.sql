WITH a AS (
    SELECT i, j, sum(v) AS v FROM matrix_cells WHERE matrix_name = 'a' AND v IS NOT NULL GROUP BY i, j
),
b AS (
    SELECT i, j, sum(v) AS v FROM matrix_cells WHERE matrix_name = 'b' AND v IS NOT NULL GROUP BY i, j
)
SELECT i, j, sum(v)::BIGINT AS v
FROM (FROM a UNION ALL SELECT a.j, b.j, a.v * b.v FROM a JOIN b ON a.i = b.i)
GROUP BY i, j
