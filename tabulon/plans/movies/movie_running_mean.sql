SELECT DISTINCT movie_id, rated_at::DATE AS rating_day,
       count(*) OVER (PARTITION BY movie_id, rated_at::DATE) AS n_day,
       count(*) OVER so_far AS n_so_far, avg(rating) OVER so_far AS mean_so_far
FROM ratings
WHERE rated_at IS NOT NULL AND isfinite(rating)
WINDOW so_far AS (PARTITION BY movie_id ORDER BY rated_at::DATE)
