WITH tags AS (
    SELECT DISTINCT movie_id, unnest([piece FOR piece IN string_split(genres, '|') IF piece <> '']) AS genre
    FROM movies
)
SELECT user_id, genre, count(*) AS n_ratings, avg(rating) AS mean_rating,
       count(*) OVER (PARTITION BY user_id) AS n_genres
FROM ratings JOIN tags USING (movie_id)
WHERE user_id IS NOT NULL AND isfinite(rating)
GROUP BY user_id, genre
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1
