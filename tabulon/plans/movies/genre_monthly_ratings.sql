WITH tags AS (
    SELECT DISTINCT movie_id, unnest([piece FOR piece IN string_split(genres, '|') IF piece <> '']) AS genre
    FROM movies
),
monthly AS (
    SELECT genre, date_trunc('month', rated_at)::DATE AS rating_month, count(*) AS n_ratings,
           count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
    FROM ratings JOIN tags USING (movie_id)
    WHERE rated_at IS NOT NULL AND isfinite(rating)
    GROUP BY ALL
)
SELECT this.*, previous.mean_rating AS previous_mean
FROM monthly this
LEFT JOIN monthly previous
  ON previous.genre = this.genre AND previous.rating_month + INTERVAL 1 MONTH = this.rating_month
