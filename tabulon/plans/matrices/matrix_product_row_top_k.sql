WITH a AS (
    SELECT i, j, sum(v) AS v FROM matrix_cells WHERE matrix_name = 'a' AND v IS NOT NULL GROUP BY i, j
),
b AS (
    SELECT i, j, sum(v) AS v FROM matrix_cells WHERE matrix_name = 'b' AND v IS NOT NULL GROUP BY i, j
),
product AS (
    SELECT a.i, b.j, sum(a.v * b.v)::BIGINT AS v
    FROM a JOIN b ON a.j = b.i
    GROUP BY ALL
)
SELECT i, (row_number() OVER (PARTITION BY i ORDER BY v DESC, j))::INT AS place, j, v
FROM product
QUALIFY place <= 3
