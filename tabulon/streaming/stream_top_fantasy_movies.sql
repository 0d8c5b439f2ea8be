WITH fantasy AS (
    SELECT movie_id, max(title) AS title
    FROM movies
    WHERE list_contains(string_split(genres, '|'), 'Fantasy')
    GROUP BY movie_id
),
means AS (
    SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM ratings
    WHERE isfinite(rating)
    GROUP BY movie_id
)
SELECT (row_number() OVER (ORDER BY round(mean_rating, 9) DESC, movie_id))::INT AS place, *
FROM fantasy JOIN means USING (movie_id)
QUALIFY place <= 10
