WITH movie_lines AS (
    SELECT line_id, file_name, string_split(line, '::') AS f
    FROM film_lines
    WHERE contains(file_name, 'movies.dat') AND len(f) >= 3
),
tags AS (
    SELECT unnest([piece FOR piece IN string_split(f[3], '|') IF piece <> '']) AS genre FROM movie_lines
)
SELECT genre, count(*) AS n, genre || chr(9) || count(*) AS out_line
FROM tags
GROUP BY genre
