WITH movie_lines AS (
    SELECT line_id, file_name, string_split(line, '::') AS f
    FROM film_lines
    WHERE contains(file_name, 'movies.dat') AND len(f) >= 3
),
earlier AS (
    SELECT movie_id::VARCHAR AS movie_id, title, genres
    FROM movies
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY title DESC NULLS LAST, genres DESC NULLS LAST) = 1
),
delivered AS (
    SELECT f[1] AS movie_id, f[2] AS title, f[3] AS genres
    FROM movie_lines
    QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY line_id DESC) = 1
)
SELECT movie_id, coalesce(d.title, s.title) AS title, coalesce(d.genres, s.genres) AS genres,
       CASE WHEN s.movie_id IS NULL THEN 'inserted'
            WHEN d.movie_id IS NULL THEN 'kept'
            WHEN s.title = d.title AND s.genres = d.genres THEN 'same'
            ELSE 'updated' END AS outcome
FROM earlier s FULL JOIN delivered d USING (movie_id)
