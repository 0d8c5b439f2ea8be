WITH tokens AS (
    SELECT file_name, regexp_extract_all(line, '\S+') AS t FROM matrix_lines
),
entries AS (
    SELECT file_name,
           if(regexp_full_match(t[1], '[+-]?\d+'), try_cast(t[1] AS BIGINT), NULL) AS i,
           if(regexp_full_match(t[2], '[+-]?\d+'), try_cast(t[2] AS BIGINT), NULL) AS j,
           if(regexp_full_match(t[3], '[+-]?\d+'), try_cast(t[3] AS BIGINT), NULL) AS v
    FROM tokens
    WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL
)
SELECT a.i, b.j, sum(a.v * b.v)::BIGINT AS v, a.i || ',' || b.j || chr(9) || sum(a.v * b.v) AS out_line
FROM entries a JOIN entries b ON a.j = b.i
WHERE a.file_name = 'matrix_a' AND b.file_name = 'matrix_b'
GROUP BY a.i, b.j
