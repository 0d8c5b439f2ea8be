WITH movie_lines AS (
    SELECT line_id, file_name, string_split(line, '::') AS f
    FROM film_lines
    WHERE contains(file_name, 'movies.dat') AND len(f) >= 3
),
rating_lines AS (
    SELECT file_name, string_split(line, '::') AS f,
           if(regexp_full_match(f[3], ' *[+-]?[\d.]+([eE][+-]?\d+)? *'),
              try_cast(f[3] AS DOUBLE), NULL) AS rating
    FROM film_lines
    WHERE NOT contains(file_name, 'movies.dat') AND isfinite(rating)
),
fantasy AS (
    SELECT f[1] AS movie_id, max(f[2]) AS title
    FROM movie_lines
    WHERE list_contains(string_split(f[3], '|'), 'Fantasy')
    GROUP BY ALL
),
best AS (
    SELECT movie_id, title, avg(rating) AS mean_rating
    FROM fantasy JOIN rating_lines ON f[2] = movie_id
    GROUP BY ALL
    ORDER BY mean_rating DESC, movie_id
    LIMIT 10
)
SELECT *, (row_number() OVER (ORDER BY mean_rating, movie_id))::INT AS line_no
FROM best
