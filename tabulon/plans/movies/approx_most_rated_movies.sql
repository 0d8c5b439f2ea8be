SELECT movie_id, count(*) AS approx_count, (SELECT count(*) FROM ratings) AS n_total
FROM ratings
GROUP BY movie_id
HAVING 500 * count(*) >= (SELECT count(*) FROM ratings)
