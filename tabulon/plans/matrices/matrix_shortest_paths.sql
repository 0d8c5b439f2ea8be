WITH RECURSIVE links AS (
    SELECT i, j, sum(v) AS v FROM matrix_cells WHERE matrix_name = 'a' GROUP BY i, j HAVING sum(v) > 0 AND i <> j
),
best(node, target, distance, n_hops) USING KEY (node) AS (
    (SELECT j, j, 0::HUGEINT, 0 FROM links GROUP BY j ORDER BY count(*) DESC, j LIMIT 1)
    UNION ALL
    SELECT i, offer.target, offer.distance + v, offer.n_hops + 1
    FROM best offer JOIN links ON j = offer.node LEFT JOIN recurring.best known ON known.node = i
    WHERE known.node IS NULL OR (offer.distance + v, offer.n_hops + 1) < (known.distance, known.n_hops)
    QUALIFY row_number() OVER (PARTITION BY i ORDER BY offer.distance + v, offer.n_hops) = 1
)
SELECT node, target, distance::BIGINT AS distance, n_hops
FROM best
