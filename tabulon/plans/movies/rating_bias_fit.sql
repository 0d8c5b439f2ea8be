WITH RECURSIVE counted AS (
    SELECT user_id, movie_id, rating, avg(rating) OVER () AS overall
    FROM ratings
    WHERE user_id IS NOT NULL AND isfinite(rating)
),
users(sweep, user_id, user_offset) AS (
    SELECT DISTINCT 0, user_id, 0::DOUBLE FROM counted
    UNION ALL
    SELECT sweep + 1, user_id, sum(rating - overall - movie_offset) / (count(*) + 5)
    FROM counted JOIN (
        SELECT sweep, movie_id, sum(rating - overall - user_offset) / (count(*) + 5) AS movie_offset
        FROM counted JOIN users USING (user_id)
        WHERE sweep < 4
        GROUP BY ALL
    ) USING (movie_id)
    GROUP BY ALL
)
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
       max(overall) + sum(rating - overall - user_offset) / (count(*) + 5) AS adjusted_mean
FROM counted JOIN users USING (user_id)
WHERE sweep = 4
GROUP BY movie_id
