WITH tokens AS (
    SELECT regexp_extract_all(line, '\S+') AS t FROM matrix_lines
),
entries AS (
    SELECT if(regexp_full_match(t[1], '[+-]?\d+'), try_cast(t[1] AS BIGINT), NULL) AS i,
           if(regexp_full_match(t[2], '[+-]?\d+'), try_cast(t[2] AS BIGINT), NULL) AS j,
           if(regexp_full_match(t[3], '[+-]?\d+'), try_cast(t[3] AS BIGINT), NULL) AS v
    FROM tokens
    WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL
)
SELECT i, j, len(factors) AS n_factors,
       if(list_contains(factors, 0), 0, try(list_reduce(factors, lambda a, b: a * b)::BIGINT)) AS product
FROM (SELECT i, j, list(v::HUGEINT) AS factors FROM entries GROUP BY i, j)
