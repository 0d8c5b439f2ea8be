SELECT genre, count(*) AS n
FROM (SELECT unnest([piece FOR piece IN string_split(genres, '|') IF piece <> '']) AS genre FROM movies)
GROUP BY genre
