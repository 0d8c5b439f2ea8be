WITH counts AS (
    SELECT genre, lower(regexp_replace(genre, '^[\x00- ]+|[\x00- ]+$', '', 'g')) AS folded, count(*) AS n
    FROM (SELECT unnest([piece FOR piece IN string_split(genres, '|') IF piece <> '']) AS genre FROM movies)
    GROUP BY ALL
),
usual AS (
    FROM counts QUALIFY row_number() OVER (PARTITION BY folded ORDER BY n DESC, genre) = 1
)
SELECT variant.genre, variant.n, usual.genre AS usual_genre, usual.n AS n_usual
FROM counts variant JOIN usual ON variant.folded = usual.folded AND variant.genre <> usual.genre
