WITH tags AS (
    SELECT DISTINCT movie_id, unnest([piece FOR piece IN string_split(genres, '|') IF piece <> '']) AS genre
    FROM movies
),
titles AS (
    SELECT movie_id, max(title) AS title FROM movies GROUP BY movie_id
),
means AS (
    SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM ratings
    WHERE isfinite(rating)
    GROUP BY movie_id
)
SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY round(mean_rating, 9) DESC, movie_id))::INT AS place,
       movie_id, title, n_ratings, mean_rating
FROM tags JOIN titles USING (movie_id) JOIN means USING (movie_id)
QUALIFY place <= 10
