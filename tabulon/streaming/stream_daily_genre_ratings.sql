WITH tags AS (
    SELECT DISTINCT movie_id, unnest([piece FOR piece IN string_split(genres, '|') IF piece <> '']) AS genre
    FROM movies
)
SELECT genre, rated_at::DATE AS rating_day, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM ratings JOIN tags USING (movie_id)
WHERE isfinite(rating) AND received_on <= rated_at::DATE + 7
GROUP BY ALL
