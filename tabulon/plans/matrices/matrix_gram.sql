WITH tall AS (
    SELECT i, j, sum(v) AS v FROM matrix_cells WHERE matrix_name = 'tall' AND v IS NOT NULL GROUP BY i, j
)
SELECT a.j AS i, b.j, sum(a.v * b.v)::BIGINT AS v, count(*) AS n_terms
FROM tall a JOIN tall b ON a.i = b.i
GROUP BY a.j, b.j
