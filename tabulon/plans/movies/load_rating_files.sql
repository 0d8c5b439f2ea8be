WITH rating_lines AS (
    SELECT file_name, string_split(line, '::') AS f,
           if(regexp_full_match(f[3], ' *[+-]?[\d.]+([eE][+-]?\d+)? *'),
              try_cast(f[3] AS DOUBLE), NULL) AS rating
    FROM film_lines
    WHERE NOT contains(file_name, 'movies.dat') AND isfinite(rating)
)
SELECT file_name, f[1] AS user_id, f[2] AS movie_id, rating,
       if(regexp_full_match(f[4], '\d{1,10}'), make_timestamp(f[4]::BIGINT * 1000000), NULL) AS rated_at
FROM rating_lines
