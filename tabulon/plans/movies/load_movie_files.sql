WITH movie_lines AS (
    SELECT line_id, file_name, string_split(line, '::') AS f
    FROM film_lines
    WHERE contains(file_name, 'movies.dat') AND len(f) >= 3
)
SELECT file_name, f[1] AS movie_id, f[2] AS title,
       [piece FOR piece IN string_split(f[3], '|') IF piece <> ''] AS genres
FROM movie_lines
