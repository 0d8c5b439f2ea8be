WITH a AS (
    SELECT i, j, sum(v) AS v FROM matrix_cells WHERE matrix_name = 'a' GROUP BY i, j HAVING sum(v) <> 0
),
neighbours AS (
    SELECT i AS x, j AS y FROM a WHERE i <> j UNION SELECT j, i FROM a WHERE i <> j
),
downward AS (
    FROM neighbours WHERE x > y
),
triangles AS (
    SELECT unnest([p.x, p.y, q.y]) AS x
    FROM downward p JOIN downward q ON q.x = p.y JOIN downward r ON r.x = p.x AND r.y = q.y
),
corners AS (
    SELECT x, count(*) AS n_triangles FROM triangles GROUP BY x
)
SELECT x AS node, degree, coalesce(n_triangles, 0) AS n_triangles
FROM (SELECT x, count(*) AS degree FROM neighbours GROUP BY x) LEFT JOIN corners USING (x)
