WITH good AS (
    SELECT [piece FOR piece IN string_split(line, '|') IF piece <> ''] AS t,
           if(regexp_full_match(t[7], ' *[+-]?[\d.]+([eE][+-]?\d+)? *'),
              try_cast(t[7] AS DOUBLE), NULL) AS rating
    FROM video_lines
    WHERE len(t) = 7 AND isfinite(rating)
),
means AS (
    SELECT t[4] AS category, count(*) AS n_lines, avg(rating) AS mean_rating FROM good GROUP BY ALL
)
SELECT *, (row_number() OVER (ORDER BY round(mean_rating, 9) DESC, category))::INT AS place
FROM means
