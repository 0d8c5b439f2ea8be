WITH a AS (
    SELECT i, j, sum(v) AS v FROM matrix_cells WHERE matrix_name = 'a' AND v IS NOT NULL GROUP BY i, j
),
tall AS (
    SELECT i, j, sum(v) AS v FROM matrix_cells WHERE matrix_name = 'tall' AND v IS NOT NULL GROUP BY i, j
)
SELECT a.i, tall.j, sum(a.v * tall.v)::BIGINT AS v
FROM a JOIN tall ON a.j = tall.i
GROUP BY ALL
