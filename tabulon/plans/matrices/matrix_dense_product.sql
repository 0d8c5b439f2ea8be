WITH tall AS (
    SELECT i, j, sum(v) AS v FROM matrix_cells WHERE matrix_name = 'tall' AND v IS NOT NULL GROUP BY i, j
),
small AS (
    SELECT i, j, sum(v) AS v FROM matrix_cells WHERE matrix_name = 'small' AND v IS NOT NULL GROUP BY i, j
)
SELECT tall.i, small.j, sum(tall.v * small.v)::BIGINT AS v
FROM tall JOIN small ON tall.j = small.i
GROUP BY ALL
