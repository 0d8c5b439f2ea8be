WITH RECURSIVE a AS (
    SELECT i, j, sum(v) AS v FROM matrix_cells WHERE matrix_name = 'a' GROUP BY i, j HAVING sum(v) <> 0
),
edges AS (
    SELECT i, j FROM a UNION SELECT j, i FROM a
),
smallest(node, component) USING KEY (node) AS (
    SELECT DISTINCT i, i FROM edges
    UNION ALL
    SELECT j, min(offer.component)
    FROM smallest offer JOIN edges ON i = offer.node JOIN recurring.smallest known ON known.node = j
    WHERE offer.component < known.component
    GROUP BY j
)
SELECT node, component, count(*) OVER (PARTITION BY component) AS component_size
FROM smallest
