WITH titles AS (
    SELECT movie_id, max(title) AS title FROM movies GROUP BY movie_id
),
counted AS (
    FROM ratings WHERE isfinite(rating)
),
damped AS (
    SELECT movie_id, title, count(*) AS n_ratings, avg(rating) AS mean_rating,
           (sum(rating) + 25 * (SELECT avg(rating) FROM counted)) / (count(*) + 25) AS damped_mean
    FROM titles JOIN counted USING (movie_id)
    GROUP BY movie_id, title
)
SELECT (row_number() OVER (ORDER BY round(damped_mean, 9) DESC, movie_id))::INT AS place, *
FROM damped
QUALIFY place <= 100
