SELECT user_id, movie_id, rating, rated_at
FROM ratings
WHERE user_id IS NOT NULL AND rated_at IS NOT NULL AND isfinite(rating)
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1
