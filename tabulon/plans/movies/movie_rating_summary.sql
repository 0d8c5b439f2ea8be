WITH titles AS (
    SELECT movie_id, max(title) AS title FROM movies GROUP BY movie_id
)
SELECT movie_id, title, count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
       median(rating) AS median_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM titles LEFT JOIN (FROM ratings WHERE isfinite(rating)) USING (movie_id)
GROUP BY ALL
