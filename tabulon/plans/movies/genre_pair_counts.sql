WITH tags AS (
    SELECT DISTINCT movie_id, unnest([piece FOR piece IN string_split(genres, '|') IF piece <> '']) AS genre
    FROM movies
),
singles AS (
    SELECT genre, count(*) AS n FROM tags GROUP BY genre
),
pairs AS (
    SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_both
    FROM tags a JOIN tags b ON a.movie_id = b.movie_id AND a.genre < b.genre
    GROUP BY ALL
)
SELECT genre_a, genre_b, n_both, a.n AS n_a, b.n AS n_b,
       n_both * (SELECT count(DISTINCT movie_id) FROM tags) / (a.n * b.n) AS lift
FROM pairs JOIN singles a ON a.genre = genre_a JOIN singles b ON b.genre = genre_b
