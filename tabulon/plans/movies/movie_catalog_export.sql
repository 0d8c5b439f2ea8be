WITH entries AS (
    SELECT movie_id, [movie_id::VARCHAR, coalesce(title, ''), coalesce(genres, '')] AS texts,
           array_to_string(texts, '::') AS line
    FROM movies
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY title DESC NULLS LAST, genres DESC NULLS LAST) = 1
)
SELECT movie_id, if(string_split(line, '::') = texts, line, NULL) AS out_line,
       if(out_line IS NULL, NULL, len([tag FOR tag IN string_split(texts[3], '|') IF tag <> '']))::INT AS n_tags
FROM entries
