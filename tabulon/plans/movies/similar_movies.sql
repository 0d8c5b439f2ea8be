WITH cells AS (
    SELECT user_id, movie_id, avg(rating) AS r, sqrt(sum(avg(rating) ** 2) OVER (PARTITION BY movie_id)) AS norm
    FROM ratings
    WHERE user_id IS NOT NULL AND isfinite(rating) AND rating > 0
    GROUP BY user_id, movie_id
),
pairs AS (
    SELECT a.movie_id, b.movie_id AS other_id, count(*) AS n_common, sum(a.r * b.r) / max(a.norm * b.norm) AS cosine
    FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL
    HAVING n_common >= 3
)
SELECT movie_id, (row_number() OVER (PARTITION BY movie_id ORDER BY round(cosine, 9) DESC, other_id))::INT AS place,
       other_id, n_common, cosine
FROM pairs
QUALIFY place <= 5
