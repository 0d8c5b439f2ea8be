WITH RECURSIVE links AS (
    SELECT i, j, sum(v) AS v FROM matrix_cells WHERE matrix_name = 'a' GROUP BY i, j HAVING sum(v) > 0
),
nodes AS (
    SELECT i, i NOT IN (SELECT i FROM links) AS dangling, count(*) OVER () AS n
    FROM (SELECT i FROM links UNION SELECT j FROM links)
),
shares AS (
    SELECT i, j, v / sum(v) OVER (PARTITION BY i) AS to_link, 0 AS to_all FROM links
    UNION ALL
    SELECT i, i, 0, dangling::INT FROM nodes
),
scores(step, node, score) AS (
    SELECT 0, i, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, j,
           0.15 / count(*) OVER () + 0.85 * (sum(score * to_link) + sum(sum(score * to_all)) OVER () / count(*) OVER ())
    FROM scores JOIN shares ON i = node
    WHERE step < 20
    GROUP BY step, j
)
SELECT node, score
FROM scores
WHERE step = 20
