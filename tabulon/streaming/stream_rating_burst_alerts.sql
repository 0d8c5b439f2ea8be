WITH hours AS (
    SELECT movie_id, date_trunc('hour', rated_at) AS hour_start, count(*) AS n_ratings
    FROM rating_feed
    WHERE isfinite(rating) AND received_at BETWEEN rated_at AND rated_at + INTERVAL 2 HOUR
    GROUP BY ALL
)
SELECT *, coalesce(sum(n_ratings) OVER day_before, 0)::BIGINT AS n_before
FROM hours
WINDOW day_before AS (
    PARTITION BY movie_id ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
)
QUALIFY n_ratings >= 10 AND 24 * n_ratings > 3 * n_before
