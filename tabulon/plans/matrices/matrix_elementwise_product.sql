WITH a AS (
    SELECT i, j, sum(v) AS v FROM matrix_cells WHERE matrix_name = 'a' AND v IS NOT NULL GROUP BY i, j
),
b AS (
    SELECT i, j, sum(v) AS v FROM matrix_cells WHERE matrix_name = 'b' AND v IS NOT NULL GROUP BY i, j
)
SELECT i, j, (a.v * b.v)::BIGINT AS v
FROM a JOIN b USING (i, j)
