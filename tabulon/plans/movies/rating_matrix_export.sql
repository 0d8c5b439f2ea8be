WITH latest AS (
    FROM ratings
    WHERE user_id IS NOT NULL AND rated_at IS NOT NULL AND isfinite(rating)
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1
),
cells AS (
    SELECT user_id, movie_id, dense_rank() OVER (ORDER BY user_id) - 1 AS i,
           dense_rank() OVER (ORDER BY movie_id) - 1 AS j, round(2 * rating)::BIGINT AS v
    FROM latest
)
SELECT *, concat_ws(' ', i, j, v) AS out_line
FROM cells
