WITH old_cells AS (
    SELECT matrix_name, i, j, sum(v) AS v FROM matrix_cells WHERE v IS NOT NULL GROUP BY ALL
),
new_cells AS (
    FROM (FROM old_cells UNION ALL BY NAME FROM matrix_changes)
    QUALIFY v IS NOT NULL
        AND row_number() OVER (PARTITION BY matrix_name, i, j ORDER BY received_on DESC NULLS LAST, change_id DESC) = 1
),
old_product AS (
    SELECT a.i, b.j, sum(a.v * b.v)::BIGINT AS old_v
    FROM old_cells a JOIN old_cells b ON a.j = b.i AND a.matrix_name = 'a' AND b.matrix_name = 'b'
    GROUP BY ALL
),
new_product AS (
    SELECT a.i, b.j, sum(a.v * b.v)::BIGINT AS v
    FROM new_cells a JOIN new_cells b ON a.j = b.i AND a.matrix_name = 'a' AND b.matrix_name = 'b'
    GROUP BY ALL
)
FROM new_product LEFT JOIN old_product USING (i, j)
