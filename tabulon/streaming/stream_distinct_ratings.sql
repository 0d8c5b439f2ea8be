SELECT DISTINCT user_id, movie_id, rating, rated_at
FROM ratings
WHERE rated_at IS NOT NULL AND isfinite(rating)
